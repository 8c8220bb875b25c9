"""Date columns and cleaning rules for trips."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index, trunc, when

PICKUP_TIME = "tpep_pickup_datetime"
PICKUP_ID = "pulocationid"
DROPOFF_ID = "dolocationid"

# Predicates a trip must satisfy, keyed by rejection reason. Null fails a rule and NaN passes. NaN
# is checked explicitly because Parquet statistics ignore it: a plain comparison would be pushed
# down to the scan, which would then skip a row group whose only passing values are NaN.
CLEANING_RULES = {
    "no_pickup_time": f"{PICKUP_TIME} IS NOT NULL",
    "no_location": f"{PICKUP_ID} IS NOT NULL",
    "bad_distance": "trip_distance IS NOT NULL AND (trip_distance > 0 OR isnan(trip_distance))",
    "bad_total": "total_amount IS NOT NULL AND (total_amount >= 0 OR isnan(total_amount))",
}


def pickup_date() -> Column:
    """Return the local date of the pickup."""
    return col(PICKUP_TIME).cast("date").alias("trip_date")


def pickup_month_start() -> Column:
    """Return the first day of the pickup month, a much cheaper grouping key than a string."""
    return trunc(pickup_date(), "month").alias("month_start")


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM. Unlike `date_format`, this does no time zone conversion."""
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    return substring_index(date_col.cast("string"), "-", 2).alias("trip_month")


def is_clean() -> Column:
    """Return whether a trip passes all rules. Never null, so negating it selects rejected trips."""
    return expr(" AND ".join(f"({rule})" for rule in CLEANING_RULES.values()))


def cleaning_outcome() -> Column:
    """Return the name of the first cleaning rule that a trip fails, or "accepted"."""
    failures = [when(~expr(rule), name) for name, rule in CLEANING_RULES.items()]
    return coalesce(*failures, lit("accepted")).alias("outcome")
