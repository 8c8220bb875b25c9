"""Column expressions for parsed event-log fields, mostly task metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tripmill.functions.numbers import add_or_zero

TIME_FIELDS = ("launch_ms", "finish_ms")
SHUFFLE_READ_FIELDS = ("remote_read_bytes", "local_read_bytes")


def when_event_type(event_type: str, value: Column | str) -> Column:
    """Return `value` for events of the given type, and null otherwise so aggregates skip them."""
    return when(
        col("event") == event_type, col(value) if isinstance(value, str) else value
    )


def duration_ms() -> Column:
    """Return finish time minus launch time, or null if either is null. Requires `TIME_FIELDS`."""
    return (col("finish_ms") - col("launch_ms")).alias("duration_ms")


def shuffle_read_bytes() -> Column:
    """Return remote plus local shuffle bytes read. Requires `SHUFFLE_READ_FIELDS`."""
    return add_or_zero(*SHUFFLE_READ_FIELDS).alias("shuffle_read_bytes")


def succeeded() -> Column:
    """Return whether the task succeeded (never null). Requires `end_reason`."""
    return col("end_reason").eqNullSafe("Success").alias("succeeded")
