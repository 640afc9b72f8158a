"""Business-intelligence marts for an online-course CRM, built on Spark.

The package turns raw user and enrollment records into four marts (daily
registrations, gap-filled daily payments, a conversion funnel by acquisition
source and weekly cohort retention) and keeps them current with guarded
ingest, incremental loads, upserts, full refreshes and rolling-window
publication.  Every transformation is a ``DataFrame -> DataFrame`` function;
I/O lives in :mod:`bimarts.sources` and the composed daily flows in
:mod:`bimarts.plans`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
