"""Incrementally update the daily table from new and reissued files, without rereading old trips.

Layout under the store's root:

    daily/trip_month=.../   the published table
    loads/<n>/totals/       immutable additive totals per file, date and location
    loads/<n>/files/        the load's source files, with the months of their clean trips
    loads/<n>/_RECORDED     marks the load as committed
    loads/<n>/_PUBLISHED    marks the load's months as rewritten

A file's current version is the one in its latest recorded load. Published months are always
rebuilt from the current totals, never from the published table, so every step is idempotent: a
load interrupted before it was recorded is redone, and one interrupted later is published by the
next run. A store supports only one writer at a time.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, isnotnull, lit, when

from tripmill.functions.trips import PICKUP_ID, is_clean, pickup_date
from tripmill.operators.performance import (
    additive_aggs,
    build_daily_from_totals,
    repartition_by_month,
    with_month,
)
from tripmill.plans.joins import filter_not_in_list, filter_in_list
from tripmill.sources import schemas, storage
from tripmill.sources.rewrite import archive_partition
from tripmill.sources.tables import (
    create_local_dataframe,
    overwrite_partitions,
    overwrite_table,
    read_or_empty,
)

_RECORDED = "_RECORDED"
_PUBLISHED = "_PUBLISHED"
_FILES_SCHEMA = "source_file string, load bigint, trip_month string"
_TOTALS_SCHEMA = (
    f"{_FILES_SCHEMA}, trip_date date, pulocationid bigint, trip_count bigint, total_revenue double, "
    "fare_sum double, fare_count bigint, tip_sum double, tip_count bigint, distance_sum double"
)


@dataclass(frozen=True)
class DailyStore:
    """The daily zone performance table under `root` and its load history."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> str:
        """Path of the month-partitioned daily table."""
        return f"{self.root}/daily"

    def read(self) -> DataFrame:
        """Read the published table."""
        return read_or_empty(self.spark, self.table, schemas.DAILY_BY_MONTH)

    def loaded_files(self) -> DataFrame:
        """Return the distinct `source_file` values that have been loaded."""
        return (
            self._read("files", _FILES_SCHEMA, self._loads(_RECORDED))
            .select("source_file")
            .distinct()
        )

    def load_new(self, trips: DataFrame, zones: DataFrame) -> list[str]:
        """Load the files in `trips` that are not loaded yet and return the rewritten months.

        For files already loaded, only a stored `source_file` column is read. If that column is
        derived from the file name, their rows are not read at all.
        """
        new_files_df = filter_not_in_list(
            trips.select("source_file"), self.loaded_files()
        )
        new_trips_df = filter_in_list(trips, new_files_df)
        if not new_trips_df.isEmpty():
            self._record(new_trips_df)
        return self._publish_waiting(zones)

    def replace_files(self, trips: DataFrame, zones: DataFrame) -> list[str]:
        """Upsert each file in `trips`, replacing earlier versions. Returns the rewritten months."""
        self._record(trips)
        return self._publish_waiting(zones)

    def rename_zones(self, zones: DataFrame) -> list[str]:
        """Republish every month with an updated lookup and return the rewritten months.

        A load applies the lookup only to the months it affects, so others would keep stale names.
        Totals are stored per id, so zones can also be split or merged without rereading trips.
        """
        return self._publish(zones, self._loads(_RECORDED), first_changed=1)

    def _loads(self, marker: str) -> set[int]:
        return set(
            map(
                int,
                storage.list_folders_with_marker(
                    self.spark, f"{self.root}/loads", marker
                ),
            )
        )

    def _read(self, dataset: str, schema: str, load_ids: Iterable[int]) -> DataFrame:
        paths = [
            storage.literal(f"{self.root}/loads/{load_id}/{dataset}")
            for load_id in load_ids
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _record(self, trips: DataFrame) -> None:
        load_id = max(self._loads(_RECORDED), default=0) + 1
        load_path = f"{self.root}/loads/{load_id}"
        # Aggregate rejected rows under a null date, so files with no clean trips are recorded too.
        totals_df = trips.groupBy(
            "source_file",
            when(is_clean(), pickup_date()).alias("trip_date"),
            when(is_clean(), col(PICKUP_ID)).alias(PICKUP_ID),
        ).agg(lit(load_id).cast("bigint").alias("load"), *additive_aggs())
        sorted_df = with_month(totals_df).sortWithinPartitions("trip_month")
        stored_df = overwrite_table(sorted_df, f"{load_path}/totals")
        files_df = stored_df.select("source_file", "load", "trip_month").distinct()
        overwrite_table(files_df, f"{load_path}/files")
        storage.write_text(self.spark, f"{load_path}/{_RECORDED}")

    def _publish_waiting(self, zones: DataFrame) -> list[str]:
        recorded_ids = self._loads(_RECORDED)
        pending_ids = sorted(recorded_ids - self._loads(_PUBLISHED))
        months = (
            self._publish(zones, recorded_ids, pending_ids[0]) if pending_ids else []
        )
        for load_id in pending_ids:
            storage.write_text(self.spark, f"{self.root}/loads/{load_id}/{_PUBLISHED}")
        return months

    def _publish(
        self, zones: DataFrame, load_ids: Collection[int], first_changed: int
    ) -> list[str]:
        """Rebuild the month partitions that gain or lose data from load `first_changed` onwards."""
        versions_df = self._editions(load_ids, first_changed)
        loads_by_month = dict(
            versions_df.groupBy("trip_month")
            .agg(
                bool_or("touched").alias("touched"),
                collect_set(when(col("current"), col("load"))),
            )
            .filter(col("touched") & isnotnull("trip_month"))
            .drop("touched")
            .collect()
        )
        totals_df = (
            self._read("totals", _TOTALS_SCHEMA, set().union(*loads_by_month.values()))
            .filter(col("trip_month").isin(list(loads_by_month)))
            .join(versions_df.filter("current"), ["source_file", "load"], "left_semi")
        )
        daily_df = repartition_by_month(build_daily_from_totals(totals_df, zones))
        overwrite_partitions(daily_df, self.table, "trip_month")
        for month, current_load_ids in loads_by_month.items():
            if not current_load_ids:
                archive_partition(self.spark, self.table, f"trip_month={month}")
        return sorted(loads_by_month)

    def _editions(self, load_ids: Iterable[int], first_changed: int) -> DataFrame:
        """Flag file versions as `current` if latest, and `touched` if being added or superseded."""
        load_id = col("load")
        file_window = Window.partitionBy("source_file")
        latest_id = F.max(load_id).over(file_window)
        published_id = F.max(when(load_id < first_changed, load_id).otherwise(0)).over(
            file_window
        )
        return self._read("files", _FILES_SCHEMA, load_ids).withColumns(
            {
                "current": load_id == latest_id,
                "touched": (latest_id > published_id) & (load_id >= published_id),
            }
        )
