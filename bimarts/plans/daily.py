"""The daily run: ingest, then the four marts, then their serving copies, in dependency order.

::

    ingest ─┬─ registration ─┬─ publish registration
            │                └─ funnel ───── publish funnel
            └─ payments ─────┬─ publish payments
                             └─ retention ── publish retention

Funnel and retention read only raw and dimension tables, so their edges set
the order but carry no data.  Each step reads what the previous steps
committed, so a rerun of the same day changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from bimarts import schemas
from bimarts.operators import funnel as funnel_ops
from bimarts.operators import loads
from bimarts.operators import payments as payment_ops
from bimarts.operators import registration as registration_ops
from bimarts.operators import retention as retention_ops
from bimarts.plans import ingest, marts
from bimarts.plans.user_counts import ChangedUsers, UserCounts
from bimarts.sources.store import Store

REGISTRATION = "registration"
PAYMENTS = "payments"
FUNNEL = "funnel"
RETENTION = "retention"


def mart_tables(store: Store) -> dict:
    """The four marts (``cdm``) and their serving copies (``bi``) in a store."""
    return {
        REGISTRATION: (store.table("cdm/registration", schemas.REGISTRATION_MART, "date"),
                       store.table("bi/registration", schemas.REGISTRATION_MART, "date")),
        PAYMENTS: (store.table("cdm/payments", schemas.PAYMENTS_MART, "date"),
                   store.table("bi/payments", schemas.PAYMENTS_MART, "date")),
        FUNNEL: (store.table("cdm/funnel", schemas.FUNNEL_MART), store.table("bi/funnel", schemas.FUNNEL_MART)),
        RETENTION: (store.table("cdm/retention", schemas.RETENTION_MART),
                    store.table("bi/retention", schemas.RETENTION_SERVING)),
    }


def daily_refresh(store: Store, day: dt.date, as_of: dt.date | None = None, force: bool = False) -> DataFrame:
    """Run the whole daily chain for batch day ``day`` with run date ``as_of`` (default: today).

    Returns one row per step with the rows of the table it left behind.
    """
    spark = store.spark
    as_of = loads.as_of_spark(spark, as_of)
    incoming_users = store.dim("incoming_users")
    incoming_enrollments = store.dim("incoming_enrollments")
    courses, sources, calendar = store.dim("courses"), store.dim("sources"), store.dim("calendar")
    tables = mart_tables(store)
    steps: list[tuple[str, str, int]] = []

    loaded, appended = ingest.run_ingest_day(store, incoming_users, incoming_enrollments, day, force)
    steps.append(("ingest", "raw", appended.count() if loaded else 0))
    users, enrollments = store.raw("users"), store.raw("enrollments")

    registration_mart, registration_bi = tables[REGISTRATION]
    reg = marts.registration_incremental(registration_mart, users)
    steps.append(("registration", "cdm/registration", reg.count()))
    payments_mart, payments_bi = tables[PAYMENTS]
    pay = marts.payments_incremental(payments_mart, enrollments, courses, calendar, as_of)
    steps.append(("payments", "cdm/payments", pay.count()))
    funnel_mart, funnel_bi = tables[FUNNEL]
    fun = marts.funnel_refresh(funnel_mart, users, enrollments, sources)
    steps.append(("funnel", "cdm/funnel", fun.count()))
    retention_mart, retention_bi = tables[RETENTION]
    ret = marts.retention_refresh(retention_mart, users, enrollments, calendar)
    steps.append(("retention", "cdm/retention", ret.count()))

    steps.append(("publish registration", "bi/registration",
                  marts.publish_window(registration_mart.read(), registration_bi, as_of).count()))
    steps.append(("publish payments", "bi/payments", marts.publish_window(payments_mart.read(), payments_bi, as_of).count()))
    steps.append(("publish funnel", "bi/funnel", marts.publish_funnel(funnel_mart.read(), funnel_bi).count()))
    steps.append(("publish retention", "bi/retention", marts.publish_retention(retention_mart.read(), retention_bi).count()))
    return spark.createDataFrame(steps, "step string, target string, row_count bigint")


def replay_days(store: Store, days: list[dt.date]) -> None:
    """Catch up on several batch days in order, refreshing after each only the marts it can have changed.

    A day that the ingest guard blocks changes no mart.  After a loaded day,
    registrations and payments are loaded from their marks; the funnel is
    rebuilt only if registrations had a new day, retention only if payments
    had.  Both are rebuilt from counts that the first refresh takes from all
    rows, and later ones move on by the users with new rows.  Refreshed marts
    are published at once.
    """
    courses, sources, calendar = store.dim("courses"), store.dim("sources"), store.dim("calendar")
    tables = mart_tables(store)
    changed = ChangedUsers(store)
    stages = UserCounts(changed, lambda u, e: funnel_ops.funnel_counts(u, e, sources), ["overall", "source"])
    cohorts = UserCounts(changed, retention_ops.cohort_counts, ["cohort_week", "week_number"])
    for day in days:
        if not ingest.run_ingest_day(store, store.dim("incoming_users"), store.dim("incoming_enrollments"), day)[0]:
            continue
        stages.add(day.isoformat())
        cohorts.add(day.isoformat())
        users, enrollments = store.raw("users"), store.raw("enrollments")
        mart, serving = tables[REGISTRATION]
        if loads.first_new_date(users, "registered_at", loads.high_water_mark(mart.read(), "date")) is not None:
            marts.publish_window(marts.registration_incremental(mart, users), serving, day)
            mart, serving = tables[FUNNEL]
            marts.publish_funnel(mart.write(funnel_ops.funnel_steps(stages.refresh(), "source")), serving)
        mart, serving = tables[PAYMENTS]
        if loads.first_new_date(enrollments, "enrolled_at", loads.high_water_mark(mart.read(), "date")) is not None:
            marts.publish_window(marts.payments_incremental(mart, enrollments, courses, calendar, day), serving, day)
            mart, serving = tables[RETENTION]
            marts.publish_retention(mart.write(retention_ops.matrix_of_counts(cohorts.refresh(), calendar)), serving)


def compare_with_rebuild(store: Store, last: dt.date) -> DataFrame:
    """Per mart, how many rows differ from a full rebuild, with payments through the day ``last``.

    Rows that landed late for days already loaded show up here: as
    ``missing_rows`` of the rebuild and ``extra_rows`` of the mart.
    """
    users, enrollments = store.raw("users"), store.raw("enrollments")
    calendar = store.dim("calendar")
    rebuilt = {
        REGISTRATION: registration_ops.registration_daily(users),
        PAYMENTS: payment_ops.payments_daily(enrollments, store.dim("courses"), calendar, last=last),
        FUNNEL: funnel_ops.funnel(users, enrollments, store.dim("sources")),
        RETENTION: retention_ops.retention_matrix(users, enrollments, calendar),
    }
    found = []
    for name, (mart, _) in mart_tables(store).items():
        current, truth = mart.read(), store.table(f"rebuilt/{name}", mart.schema).write(rebuilt[name])
        differences = truth.exceptAll(current).count(), current.exceptAll(truth).count()
        found.append((name, current.count(), truth.count(), *differences))
    return store.spark.createDataFrame(
        found, "mart string, mart_rows bigint, rebuilt_rows bigint, missing_rows bigint, extra_rows bigint"
    )
