"""Load the zone lookup table and upsert new releases into it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripmill.operators.zones import upsert_zone_release
from tripmill.sources import schemas, storage
from tripmill.sources.rewrite import recover_interrupted_rewrite, safety_copy
from tripmill.sources.tables import overwrite_table, read_or_empty
from tripmill.sources.zone_files import parse_zone_lines


def load_lookup(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite `table_path` with valid CSV records and `quarantine_path` with raw invalid lines.

    Returns one row per line written to either table, with a `valid` flag.
    """
    storage.require_disjoint_paths(lines.sparkSession, table_path, quarantine_path)
    parsed = parse_zone_lines(lines)
    valid = overwrite_table(
        parsed.filter("valid").select("line_no", *schemas.ZONES.names), table_path
    )
    invalid = overwrite_table(
        parsed.filter("NOT valid").select("line_no", "line"), quarantine_path
    )
    return valid.select(
        "line_no", lit(True).alias("valid"), *schemas.ZONES.names
    ).unionByName(
        invalid.select("line_no", lit(False).alias("valid")), allowMissingColumns=True
    )


def apply_release(lines: DataFrame, table_path: str) -> DataFrame:
    """Upsert raw CSV lines into the lookup table and return it with each row's latest `change`."""
    spark = lines.sparkSession
    recover_interrupted_rewrite(
        spark, table_path, partial(overwrite_table, path=table_path)
    )
    merged = upsert_zone_release(
        read_or_empty(spark, table_path, schemas.ZONES), parse_zone_lines(lines)
    )
    with safety_copy(merged, table_path) as staged:
        return overwrite_table(staged, table_path)
