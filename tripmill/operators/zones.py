"""Enrich locations with zone names and maintain the zone lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tripmill.functions.trips import PICKUP_ID
from tripmill.plans.joins import join_lookup, join_salted, require_broadcast

JOIN_STRATEGIES = ("auto", "shuffle", "broadcast")
_LOOKUP_COLUMNS = ("locationid", "borough", "zone")
_NAME_COLUMNS = ("borough", "zone", "service_zone")


def attach_zones(
    df: DataFrame,
    zones: DataFrame,
    id_column: str = PICKUP_ID,
    prefix: str = "",
    strategy: str = "auto",
) -> DataFrame:
    """Left-join `locationid`, `borough` and `zone`, prepending `prefix` to each column name.

    Rows with an unmatched or null id get null zone columns; duplicate lookup ids multiply rows.
    With "auto", Spark broadcasts a lookup below its size threshold and otherwise shuffles,
    splitting hot keys adaptively. "shuffle" forces a sort-merge join. "broadcast" checks the
    lookup size and raises `BroadcastTooLarge` if it cannot be broadcast.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(
            f"join strategy must be one of {JOIN_STRATEGIES}, not {strategy!r}"
        )
    lookup = zones.select(*(col(name).alias(prefix + name) for name in _LOOKUP_COLUMNS))
    if strategy == "shuffle":
        lookup = lookup.hint("merge")
    elif strategy == "broadcast":
        lookup = require_broadcast(lookup)
    return df.join(lookup, col(id_column) == col(f"{prefix}locationid"), "left")


def name_pickups(trips: DataFrame, zones: DataFrame, salted: bool = False) -> DataFrame:
    """Add zone columns to trips like `attach_zones`, handling skew in the pickup id.

    The lookup is broadcast after a size check. If it is too large or `salted` is set, both sides
    are shuffled, with hot and null keys detected from row counts and salted across tasks.
    """
    lookup = zones.select(col("locationid").alias(PICKUP_ID), *_LOOKUP_COLUMNS)
    if salted:
        enriched = join_salted(trips, lookup, [PICKUP_ID], "left")
    else:
        enriched = join_lookup(trips, lookup, [PICKUP_ID])
    return enriched.select(*trips.columns, *_LOOKUP_COLUMNS)


def _count_trips_by_location(trips: DataFrame) -> DataFrame:
    location_id = col(PICKUP_ID).alias("locationid")
    return trips.groupBy(location_id).agg(count("*").alias("trip_rows"))


def audit_join(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Report input and left-join output row counts and match status for each id on either side."""
    lookup_counts = zones.groupBy("locationid").agg(
        count("*").alias("lookup_rows"),
        count_distinct(struct("borough", "zone")).alias("lookup_names"),
    )
    counts = _count_trips_by_location(trips).join(lookup_counts, "locationid", "full")
    counts = counts.fillna(0, ["trip_rows", "lookup_rows", "lookup_names"])
    trip_rows = col("trip_rows")
    lookup_rows = col("lookup_rows")
    status = (
        when(lookup_rows == 0, "unmatched")
        .when(lookup_rows > 1, "repeated")
        .when(trip_rows == 0, "unused")
        .otherwise("ok")
    )
    joined_rows = trip_rows * greatest(lookup_rows, lit(1))
    return counts.withColumns({"joined_rows": joined_rows, "status": status})


def upsert_zone_release(zones: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a release from `parse_zone_lines` into the lookup, recording each row's `change`.

    The last valid line per id replaces all existing rows for that id and is marked "inserted",
    "unchanged" or "updated". Ids absent from the release are "kept", including any duplicates.
    """
    names = struct(*_NAME_COLUMNS)
    valid_lines = release.filter("valid")
    latest = valid_lines.groupBy("locationid").agg(
        max_by(names, "line_no").alias("new")
    )
    current = zones.groupBy("locationid").agg(
        F.min(names).alias("low"), F.max(names).alias("high")
    )
    change_type = (
        when(isnull("low"), "inserted")
        .when((col("low") == col("new")) & (col("high") == col("new")), "unchanged")
        .otherwise("updated")
    )
    upserts = latest.join(current, "locationid", "left")
    retained = zones.join(latest, "locationid", "left_anti")
    return upserts.select(
        "locationid", "new.*", change_type.alias("change")
    ).unionByName(
        retained.select("locationid", *_NAME_COLUMNS, lit("kept").alias("change"))
    )


def with_trip_counts(lookup: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `trip_rows`, the raw trip count per pickup id, to a lookup."""
    return lookup.join(_count_trips_by_location(trips), "locationid", "left").fillna(
        0, ["trip_rows"]
    )
