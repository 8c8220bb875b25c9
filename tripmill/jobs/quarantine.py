"""Write accepted and rejected trips to separate tables so that no rows are silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripmill.operators.cleaning import (
    clean_trips,
    get_rejected_trips,
    row_count_and_revenue_aggs,
)
from tripmill.sources import storage
from tripmill.sources.tables import overwrite_table


def split_trips(
    trips: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite both tables and return row count and revenue per source file and `outcome`."""
    storage.require_disjoint_paths(trips.sparkSession, accepted_path, quarantine_path)
    accepted_df = overwrite_table(clean_trips(trips), accepted_path).withColumn(
        "outcome", lit("accepted")
    )
    rejected_df = overwrite_table(get_rejected_trips(trips), quarantine_path)
    combined_df = accepted_df.select(*rejected_df.columns).unionByName(rejected_df)
    return combined_df.groupBy("source_file", "outcome").agg(
        *row_count_and_revenue_aggs()
    )
