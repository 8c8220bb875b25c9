"""Profile the input data before any tuning."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.trips import PICKUP_ID, PICKUP_TIME
from tripmill.operators.profiling import dataset_overview
from tripmill.plans.inspection import input_partitions
from tripmill.session import describe_session
from tripmill.sources.trip_files import load_trip_files
from tripmill.sources.zone_files import read_zones


@dataclass(frozen=True)
class InspectionResult:
    """Session and file metadata (`facts`) and a profile of the data (`overview`)."""

    facts: Mapping[str, object]
    overview: DataFrame


def inspect_input(
    spark: SparkSession, trips_path: str, zones_path: str
) -> InspectionResult:
    """Profile the trip files and the lookup, and report how this session would read them."""
    loaded = load_trip_files(spark, trips_path, needed=[PICKUP_TIME, PICKUP_ID])
    metadata = {
        **describe_session(spark),
        "trip_schema": loaded.trips.schema.treeString().rstrip(),
        "schema_changes": [str(change) for change in loaded.changes],
        "parquet_files": loaded.file_count,
        "input_partitions": input_partitions(loaded.trips),
    }
    return InspectionResult(
        metadata, dataset_overview(loaded.trips, read_zones(spark, zones_path))
    )
