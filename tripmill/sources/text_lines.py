"""Add line numbers to rows read from text files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from tripmill.plans.lineage import materialize
from tripmill.plans.ordering import exclusive_running_sum


def add_line_numbers(
    text_df: DataFrame, document: Column, part_order: Sequence[Column] = ()
) -> DataFrame:
    """Return `document`, `line_no` (1-based) and `line` for each row of a text file scan.

    `document` and `part_order` are expressions over the file name that group files into documents
    and order the files within each one. Lines are counted per file split and only those counts are
    sorted, so a large document is never shuffled into a single task.
    """
    split_key = struct(*part_order, "_metadata.file_path", "_metadata.file_block_start")
    lines_df = materialize(
        text_df.select(
            document.alias("document"),
            split_key.alias("split"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line"),
        )
    )
    split_stats_df = lines_df.groupBy("document", "split").agg(
        count("*").alias("lines"), F.min("row_id").alias("first_row_id")
    )
    offset = (
        exclusive_running_sum("lines", ["document"], ["split"])
        + 1
        - col("first_row_id")
    )
    offsets_df = materialize(split_stats_df.select("split", offset.alias("shift")))
    line_no = (col("row_id") + col("shift")).alias("line_no")
    return lines_df.join(offsets_df, "split").select("document", line_no, "line")
