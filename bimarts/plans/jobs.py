"""Runnable jobs: each takes a session and the folder of the raw tables and returns a DataFrame.

Jobs that write (loads, refreshes, publications) work in a fresh store under
the session's shared checkpoint folder and return what they left behind.
The parameters (run dates, cohort start, feed days) are those of the daily
deployment over the stored CRM data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bimarts import schemas
from bimarts.operators import active_payers, forecast
from bimarts.operators import funnel as funnel_ops
from bimarts.operators import history
from bimarts.operators import loads
from bimarts.operators import payers
from bimarts.operators import payments as payment_ops
from bimarts.operators import profiles
from bimarts.operators import propensity
from bimarts.operators import quality
from bimarts.operators import registration as registration_ops
from bimarts.operators import retention as retention_ops
from bimarts.plans import corrections, daily, funnel_state, ingest, marts
from bimarts.sources.store import Store, new_run_dir
from bimarts.sources.tables import read_table

# Parameters of the daily deployment.
INGEST_DAY = dt.date(2025, 12, 26)
FEED_DAYS = [dt.date(2025, 12, 25) + dt.timedelta(days=i) for i in range(7)]
FORECAST_START = dt.date(2025, 11, 24)
CATCH_UP_DAYS = [dt.date(2025, 6, 1) + dt.timedelta(days=i) for i in range(30)]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _store(spark: SparkSession, data_dir: str, label: str) -> Store:
    return Store(spark, new_run_dir(spark, label), data_dir)


# --- registration -----------------------------------------------------------------------------


def age_group_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored user with the age band of the registration mart."""
    return registration_ops.age_group_bands(_t(spark, data_dir, "users"))


def registration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per registration day, city, source id and age band."""
    return registration_ops.registration_daily(_t(spark, data_dir, "users"))


def registrations_weekly_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly registrations per exact source name."""
    return registration_ops.registrations_weekly_by_source(_t(spark, data_dir, "users"), _t(spark, data_dir, "sources"))


def registrations_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily registrations of the four weeks from the forecast's start."""
    return forecast.registrations_forecast(_t(spark, data_dir, "users"), FORECAST_START)


# --- payments ---------------------------------------------------------------------------------


def payments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid enrollments and list-price revenue per calendar day and course, empty days filled."""
    return payment_ops.payments_daily(
        _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "courses"), _t(spark, data_dir, "calendar")
    )


def revenue_monthly_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments and list-price revenue per course."""
    return payment_ops.revenue_monthly_by_course(_t(spark, data_dir, "enrollments"), _t(spark, data_dir, "courses"))


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers, payments and revenue per source name of the paying user."""
    return payment_ops.revenue_by_source(
        _t(spark, data_dir, "enrollments"),
        _t(spark, data_dir, "users"),
        _t(spark, data_dir, "sources"),
        _t(spark, data_dir, "courses"),
    )


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar day with its running total."""
    return payment_ops.daily_revenue_running_total(payments_daily(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's reported revenue changed afterwards, as late payments came in."""
    return payment_ops.revenue_restatements(_t(spark, data_dir, "enrollments"), _t(spark, data_dir, "courses"))


def revenue_by_city_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by the city where the users lived when they paid."""
    names = ("users", "incoming_users", "enrollments", "incoming_enrollments", "courses")
    return history.revenue_by_city_at_payment(*[_t(spark, data_dir, name) for name in names])


def top_courses_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue courses of each month."""
    return payment_ops.top_courses_by_month(revenue_monthly_by_course(spark, data_dir))


def payer_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gain and loss of paying users."""
    return payers.payer_growth_monthly(_t(spark, data_dir, "enrollments"))


def next_course_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which course students buy after which, and how often a purchase is their last."""
    return payers.next_course_paths(_t(spark, data_dir, "enrollments"))


def weekly_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying users and payments per Monday-starting week."""
    return payment_ops.weekly_active_payers(_t(spark, data_dir, "enrollments"))


def unpriced_paid_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid enrollments of courses without a price."""
    return payment_ops.unpriced_paid_enrollments(_t(spark, data_dir, "enrollments"), _t(spark, data_dir, "courses"))


# --- funnel -----------------------------------------------------------------------------------


def funnel_user_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolling user: ever trial, ever paid, both."""
    return funnel_ops.funnel_user_stages(_t(spark, data_dir, "enrollments"))


def funnel_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, trial, trial-and-paid and paid users per source name."""
    return funnel_ops.funnel_counts_by_source(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "sources")
    )


def funnel_counts_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four funnel counts over everyone, always one row."""
    return funnel_ops.funnel_counts_overall(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-step funnel with two exact rates per source name and overall."""
    return funnel_ops.funnel(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "sources")
    )


def funnel_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-step funnel with rates per city."""
    return funnel_ops.funnel_by_city(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


def funnel_by_registration_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts per registration month."""
    return funnel_ops.funnel_by_registration_month(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


def funnel_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts for every choice of source, city and registration month, with all subtotals."""
    return funnel_ops.funnel_totals_cube(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "sources")
    )


def trial_then_paid_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-after-trial users next to the order-blind count per source."""
    return funnel_ops.trial_then_paid_by_source(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "sources")
    )


def user_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the exact three-place share of paid enrollments."""
    return funnel_ops.user_conversion_rates(_t(spark, data_dir, "enrollments"))


# --- retention --------------------------------------------------------------------------------


def calendar_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday weeks of the calendar from the cohort start."""
    return retention_ops.calendar_weeks(_t(spark, data_dir, "calendar"))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per registration week."""
    return retention_ops.cohort_sizes(_t(spark, data_dir, "users"))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paid enrollment with cohort week, activity week and offset."""
    return retention_ops.cohort_activity(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


def retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying users per cohort week and offset 0 to 5."""
    return retention_ops.retention_counts(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


def retention_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort weeks and offsets whose activity week is a calendar week."""
    return retention_ops.retention_grid(retention_ops.calendar_weeks(_t(spark, data_dir, "calendar")))


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact retention rate per grid cell."""
    users, enrollments = _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments")
    return retention_ops.retention_rates(
        retention_grid(spark, data_dir),
        retention_ops.retention_counts(users, enrollments),
        retention_ops.cohort_sizes(users),
    )


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohort retention matrix of paid activity, weeks 0 to 5."""
    return retention_ops.retention_matrix(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "calendar")
    )


def retention_matrix_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix crediting each payment to the user whose id equals the enrollment id."""
    return retention_ops.retention_matrix_as_written(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "calendar")
    )


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly paid retention per source name in long form."""
    return retention_ops.retention_by_source(
        _t(spark, data_dir, "users"),
        _t(spark, data_dir, "enrollments"),
        _t(spark, data_dir, "sources"),
        _t(spark, data_dir, "calendar"),
    )


def cumulative_paid_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort that has paid by each week offset."""
    return retention_ops.cumulative_paid_retention(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "calendar")
    )


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative list-price revenue of each weekly cohort by week offset 0 to 5, and per registered user
    (a lifetime-value curve).
    """
    return retention_ops.cohort_revenue_curve(
        _t(spark, data_dir, "users"),
        _t(spark, data_dir, "enrollments"),
        _t(spark, data_dir, "courses"),
        _t(spark, data_dir, "calendar"),
    )


# --- paying users -----------------------------------------------------------------------------


def time_to_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from registration to the first payment per paying user."""
    return payers.time_to_first_payment(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


def payment_latency_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of minutes to first payment per source."""
    return payers.payment_latency_by_source(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "sources")
    )


def course_mix_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled users and paid enrollments per age band and course."""
    return payers.course_mix_by_age_group(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


def repeat_course_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who paid for the same course more than once."""
    return payers.repeat_course_purchases(_t(spark, data_dir, "enrollments"))


def approx_distinct_payers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of paying users per source."""
    return payers.approx_distinct_payers_by_source(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "sources")
    )


def approx_weekly_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of paying users per week."""
    return payers.approx_weekly_active_payers(_t(spark, data_dir, "enrollments"))


def approx_payment_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch percentiles of minutes to first payment per source."""
    return payers.approx_payment_latency_quantiles(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "sources")
    )


def payers_by_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact paying users of every range of weeks, from stored weekly bitmaps."""
    weekly = _store(spark, data_dir, "payers_by_week_range").table("cdm/weekly_payers", schemas.WEEKLY_PAYERS)
    return active_payers.payers_by_week_range(weekly.write(active_payers.weekly_payer_bitmaps(_t(spark, data_dir, "enrollments"))))


def rolling_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated paying users of the last 7 and 30 days, from stored daily sketches."""
    daily_payers = _store(spark, data_dir, "rolling_active_payers").table("cdm/daily_payers", schemas.DAILY_PAYERS)
    sketches = daily_payers.write(active_payers.daily_payer_sketches(_t(spark, data_dir, "enrollments")))
    return active_payers.rolling_active_payers(sketches, _t(spark, data_dir, "calendar"))


def payment_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed log-odds score of paying within 28 days, learned from earlier users."""
    return propensity.payment_propensity_scores(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


# --- data quality -----------------------------------------------------------------------------


def orphan_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments whose user id matches no stored user."""
    return quality.orphan_enrollments(_t(spark, data_dir, "enrollments"), _t(spark, data_dir, "users"))


def unknown_source_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per source id that has no source row."""
    return quality.unknown_source_users(_t(spark, data_dir, "users"), _t(spark, data_dir, "sources"))


def payment_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored status spelling with counts and a canonical flag."""
    return quality.payment_status_profile(_t(spark, data_dir, "enrollments"))


def repeated_enrollment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment ids stored more than once."""
    return quality.repeated_enrollment_rows(_t(spark, data_dir, "enrollments"))


def enrollments_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments dated before their user's registration."""
    return quality.enrollments_before_registration(_t(spark, data_dir, "enrollments"), _t(spark, data_dir, "users"))


def late_loaded_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration day, users that landed late."""
    return quality.late_loaded_registrations(_t(spark, data_dir, "users"))


def overnight_guard_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose ingest guard is tripped only by past-midnight enrollments."""
    return quality.overnight_guard_blocks(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


# --- keys, feeds and guards -------------------------------------------------------------------


def max_stored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest stored user and enrollment ids."""
    return loads.max_stored_ids(_t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"))


def assign_ids_to_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive new ids for valid new delivered users."""
    return loads.assign_ids_to_new_users(_t(spark, data_dir, "users"), _t(spark, data_dir, "incoming_users"))


def eligible_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, catalogue courses not taken before registering."""
    return loads.eligible_courses(
        _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "courses")
    )


def rolling_window_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start of the three-month publication window per run date."""
    return loads.rolling_window_starts(_t(spark, data_dir, "calendar"))


def new_incoming_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered user rows whose id is not stored."""
    return loads.new_incoming(_t(spark, data_dir, "incoming_users"), _t(spark, data_dir, "users"))


def new_incoming_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered enrollment rows whose id is not stored."""
    return loads.new_incoming(_t(spark, data_dir, "incoming_enrollments"), _t(spark, data_dir, "enrollments"))


def unloaded_batch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered batch day, whether the stored tables have no row on it."""
    return loads.unloaded_batch_days(
        _t(spark, data_dir, "incoming_users"),
        _t(spark, data_dir, "incoming_enrollments"),
        _t(spark, data_dir, "users"),
        _t(spark, data_dir, "enrollments"),
    )


def validate_incoming_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failing delivered rows to the quarantine table and the valid rows apart; return the quarantine."""
    store = _store(spark, data_dir, "validate_incoming_feed")
    incoming_users, incoming_enrollments = _t(spark, data_dir, "incoming_users"), _t(spark, data_dir, "incoming_enrollments")
    store.table("valid_incoming_users", schemas.INCOMING_USERS).write(quality.valid_incoming_users(incoming_users))
    store.table("valid_incoming_enrollments", schemas.INCOMING_ENROLLMENTS).write(
        quality.valid_incoming_enrollments(incoming_enrollments)
    )
    rejected = quality.validate_incoming_feed(incoming_users, incoming_enrollments)
    return store.table(ingest.QUARANTINE_TABLE, schemas.QUARANTINE).write(rejected)


def raw_row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the audit row into the audit table; a second run replaces it."""
    return ingest.refresh_audit(_store(spark, data_dir, "raw_row_count_audit"))


def upsert_users_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users merged with the latest valid delivered rows."""
    store = _store(spark, data_dir, "upsert_users_from_feed")
    merged = loads.upsert_users_from_feed(_t(spark, data_dir, "users"), _t(spark, data_dir, "incoming_users"))
    return store.table("users", schemas.USER_VALUES).write(merged)


def upsert_enrollments_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored enrollments merged with the latest valid delivered rows."""
    store = _store(spark, data_dir, "upsert_enrollments_from_feed")
    merged = loads.upsert_enrollments_from_feed(
        _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "incoming_enrollments")
    )
    return store.table("enrollments", schemas.ENROLLMENT_VALUES).write(merged)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per user: origin, age band, trials, payments, revenue and first and last times."""
    store = _store(spark, data_dir, "user_profiles")
    tables = [_t(spark, data_dir, name) for name in ("users", "enrollments", "courses", "sources")]
    return store.table("user_profiles", schemas.USER_PROFILES).write(profiles.user_profiles(*tables))


def user_history_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user's attributes, as the feed corrects them."""
    store = _store(spark, data_dir, "user_history_from_feed")
    history = profiles.user_history(_t(spark, data_dir, "users"), _t(spark, data_dir, "incoming_users"))
    return store.table("user_history", schemas.USER_HISTORY).write(history)


def enrollment_status_by_feed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment statuses after each feed day, from a log of the delivered corrections."""
    return corrections.replay_corrections(_store(spark, data_dir, "enrollment_status_by_feed_day"))


# --- ingest -----------------------------------------------------------------------------------


def ingest_incoming_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded ingest of one delivered batch day."""
    store = _store(spark, data_dir, "ingest_incoming_day")
    return ingest.ingest_day(store, store.dim("incoming_users"), store.dim("incoming_enrollments"), INGEST_DAY)


def ingest_replay_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest of every feed day in order against the growing tables."""
    store = _store(spark, data_dir, "ingest_replay_all_days")
    return ingest.ingest_days(store, store.dim("incoming_users"), store.dim("incoming_enrollments"), FEED_DAYS)


def funnel_incremental_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel after each feed day, moved on by the day's new rows alone."""
    return funnel_state.replay(_store(spark, data_dir, "funnel_incremental_replay"), FEED_DAYS)


# --- mart loads and publication ---------------------------------------------------------------


def registration_mart_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the registration mart."""
    store = _store(spark, data_dir, "registration_mart_rebuild")
    return marts.registration_rebuild(daily.mart_tables(store)[daily.REGISTRATION][0], _t(spark, data_dir, "users"))


def funnel_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly full rebuild of the funnel mart."""
    store = _store(spark, data_dir, "funnel_mart_refresh")
    return marts.funnel_refresh(
        daily.mart_tables(store)[daily.FUNNEL][0],
        _t(spark, data_dir, "users"),
        _t(spark, data_dir, "enrollments"),
        _t(spark, data_dir, "sources"),
    )


def retention_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly full rebuild of the retention mart."""
    store = _store(spark, data_dir, "retention_mart_refresh")
    return marts.retention_refresh(
        daily.mart_tables(store)[daily.RETENTION][0],
        _t(spark, data_dir, "users"),
        _t(spark, data_dir, "enrollments"),
        _t(spark, data_dir, "calendar"),
    )


def publish_funnel_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full serving copy of the funnel, NULL rates kept."""
    store = _store(spark, data_dir, "publish_funnel_copy")
    mart, serving = daily.mart_tables(store)[daily.FUNNEL]
    built = marts.funnel_refresh(
        mart, _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "sources")
    )
    return marts.publish_funnel(built, serving)


def publish_retention_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full serving copy of the retention matrix as floats, NULL cells as 0.0."""
    store = _store(spark, data_dir, "publish_retention_copy")
    mart, serving = daily.mart_tables(store)[daily.RETENTION]
    built = marts.retention_refresh(
        mart, _t(spark, data_dir, "users"), _t(spark, data_dir, "enrollments"), _t(spark, data_dir, "calendar")
    )
    return marts.publish_retention(built, serving)


def marts_catch_up_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the incremental registration load for each day of June 2025, seeing only landed rows."""
    store = _store(spark, data_dir, "marts_catch_up_replay")
    mart = daily.mart_tables(store)[daily.REGISTRATION][0]
    return marts.catch_up_registration(mart, _t(spark, data_dir, "users"), CATCH_UP_DAYS)


def daily_refresh_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, mart loads and publication of one day in dependency order."""
    store = _store(spark, data_dir, "daily_refresh_chain")
    return daily.daily_refresh(store, INGEST_DAY, INGEST_DAY)
