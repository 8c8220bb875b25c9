"""Wall-clock (`timestamp_ntz`) arithmetic that is independent of the session time zone.

`timestamp_diff`, `unix_micros` and `date_format` all use that zone, and shift times in a DST gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit


def epoch() -> Column:
    """Return the Unix epoch as a `timestamp_ntz`."""
    return lit("1970-01-01").cast("timestamp_ntz")


def epoch_millis(utc_timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to milliseconds since the epoch, rounded down."""
    seconds = (utc_timestamp - epoch()).cast("decimal(19, 6)")
    return floor(seconds * 1000).cast("bigint")
