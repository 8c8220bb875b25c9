"""File pruning effectiveness for single-month scans of trip files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, month, sequence, year

from tripmill.functions.trips import month_label, pickup_month_start
from tripmill.plans.lineage import materialize


def month_scan_cost(trips: DataFrame, file: str = "source_file") -> DataFrame:
    """Return each pickup month's row count and the number of files and rows scanned to read it.

    A file can be skipped only if the month is outside its min/max pickup range, so a single outlier
    timestamp can widen that range by years. `read_factor` is the read amplification (rows read per
    matching row) that month partitions or time-sorted files would avoid. Pass
    "_metadata.file_path" as `file` to evaluate the storage layout instead of the source files.
    """
    month_index = (year("month_start") * 12 + month("month_start")).alias("month_no")
    counts = materialize(
        trips.groupBy(col(file).alias("file"), pickup_month_start()).count()
    )
    matching_counts = counts.groupBy(month_index, month_label("month_start")).agg(
        F.sum("count").alias("rows"), count("*").alias("files_with_rows")
    )
    month_range = sequence(F.min(month_index), F.max(month_index))
    scanned_counts = (
        counts.groupBy("file")
        .agg(month_range.alias("spanned"), F.sum("count").alias("file_rows"))
        .select(explode("spanned").alias("month_no"), "file_rows")
        .groupBy("month_no")
        .agg(count("*").alias("files_read"), F.sum("file_rows").alias("rows_read"))
    )
    costs = matching_counts.join(scanned_counts, "month_no").drop("month_no")
    return costs.withColumn("read_factor", col("rows_read") / col("rows"))
