"""Composed flows: guarded ingest, incremental and full mart loads, publication and the daily chain."""
