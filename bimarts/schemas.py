"""Declared schemas of every raw, dimension, mart and audit table.

Tables are always read and written with these schemas; nothing is inferred.
Times are wall-clock ``timestamp_ntz`` values with no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()
_STR = T.StringType()
_RATE = T.DecimalType(9, 3)
_MONEY = T.DecimalType(22, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


USERS = _struct(
    ("id", _LONG),
    ("registered_at", _TS),
    ("age", _INT),
    ("city_id", _INT),
    ("source_id", _INT),
    ("loaded_at", _TS),
)

ENROLLMENTS = _struct(
    ("id", _LONG),
    ("user_id", _LONG),
    ("course_id", _INT),
    ("enrolled_at", _TS),
    ("payment_status", _STR),
    ("loaded_at", _TS),
)

# The stored columns without the landing time, as merged from the feeds.
USER_VALUES = T.StructType(USERS.fields[:5])
ENROLLMENT_VALUES = T.StructType(ENROLLMENTS.fields[:5])

INCOMING_USERS = _struct(
    ("batch_day", _DATE),
    ("id", _LONG),
    ("registered_at", _TS),
    ("age", _INT),
    ("city_id", _INT),
    ("source_id", _INT),
)

INCOMING_ENROLLMENTS = _struct(
    ("batch_day", _DATE),
    ("id", _LONG),
    ("user_id", _LONG),
    ("course_id", _INT),
    ("enrolled_at", _TS),
    ("payment_status", _STR),
)

COURSES = _struct(("id", _INT), ("price", T.DecimalType(12, 2)))
SOURCES = _struct(("id", _INT), ("source", _STR))
CALENDAR = _struct(("calendar_date", _DATE))

REGISTRATION_MART = _struct(
    ("date", _DATE),
    ("city_id", _INT),
    ("source_id", _INT),
    ("age_group", _STR),
    ("users_count", _LONG),
)

PAYMENTS_MART = _struct(
    ("date", _DATE),
    ("course_id", _INT),
    ("successful_payments", _LONG),
    ("revenue", _MONEY),
)

FUNNEL_MART = _struct(
    ("source", _STR),
    ("step_number", _INT),
    ("funnel_step", _STR),
    ("users_count", _LONG),
    ("cv_from_prev", _RATE),
    ("cv_from_reg", _RATE),
)

# What is known of each user's stages, and the counts that follow from it.
FUNNEL_USERS = _struct(
    ("user_id", _LONG), ("source_id", _INT), ("is_user", T.BooleanType()), ("had_trial", T.BooleanType()), ("had_paid", T.BooleanType())
)
FUNNEL_COUNTS = _struct(
    ("overall", T.BooleanType()), ("source", _STR), *[(c, _LONG) for c in ("registered", "trial", "trial_and_paid", "paid")]
)

RETENTION_MART = _struct(("cohort_week", _DATE), *[(f"week_{k}", _RATE) for k in range(6)])

RETENTION_SERVING = _struct(("cohort_week", _DATE), *[(f"week_{k}", T.DoubleType()) for k in range(6)])

ROW_COUNT_AUDIT = _struct(("id", _INT), ("users_row_count", _LONG), ("enrollments_row_count", _LONG))

# Landing time up to which a mart is known to count all rows, and the dates restated after late rows.
LANDING_MARKS = _struct(("mart", _STR), ("landed_until", _TS))
RESTATEMENTS = _struct(
    ("mart", _STR), ("date", _DATE), ("old_count", _LONG), ("new_count", _LONG), ("old_revenue", _MONEY), ("new_revenue", _MONEY)
)

FORECAST = _struct(("date", _DATE), ("expected", T.DoubleType()))
WEEKLY_PAYERS = _struct(("week_start", _DATE), ("bucket", _LONG), ("payers", T.BinaryType()))
DAILY_PAYERS = _struct(("day", _DATE), ("payers", T.BinaryType()))

QUARANTINE = _struct(("table_name", _STR), ("batch_day", _DATE), ("id", _LONG), ("reason", _STR))

# Raw and dimension tables by the name they are stored under.
USER_PROFILES = _struct(
    ("user_id", _LONG),
    ("registered_at", _TS),
    ("city_id", _INT),
    ("source", T.StringType()),
    ("age_group", T.StringType()),
    ("enrollments", _LONG),
    ("trials", _LONG),
    ("payments", _LONG),
    ("paid_courses", _LONG),
    ("revenue", T.DecimalType(22, 2)),
    ("first_trial_at", _TS),
    ("first_paid_at", _TS),
    ("last_enrolled_at", _TS),
)
USER_HISTORY = _struct(
    ("id", _LONG), ("version", _INT), ("valid_from", _DATE), ("valid_to", _DATE), *[(f.name, f.dataType) for f in USERS.fields[1:5]]
)

RAW_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "enrollments": ENROLLMENTS,
    "incoming_users": INCOMING_USERS,
    "incoming_enrollments": INCOMING_ENROLLMENTS,
    "courses": COURSES,
    "sources": SOURCES,
    "calendar": CALENDAR,
}
