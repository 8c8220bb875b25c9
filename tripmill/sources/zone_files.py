"""Read the zone lookup from CSV or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trim, when

from tripmill.functions.csv_fields import parse_csv_fields, starts_with_field
from tripmill.sources import schemas
from tripmill.sources.text_lines import add_line_numbers


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from Parquet files if `path` has any, otherwise from CSV with a header.

    Column names are matched case-insensitively; `service_zone` is optional. A malformed CSV record
    fails the job. Use `parse_zone_lines` to flag such records as invalid instead.
    """
    parquet_df = spark.read.schema(schemas.ZONES).parquet(
        path, pathGlobFilter="*.parquet"
    )
    if parquet_df.inputFiles():
        zones = spark.read.parquet(path, pathGlobFilter="*.parquet")
    else:
        zones = spark.read.csv(path, header=True, escape='"', mode="FAILFAST")
    zones = zones.toDF(*map(str.lower, zones.columns))
    for name in ("locationid", "borough", "zone"):
        if name not in zones.columns:
            raise ValueError(f"column {name} is missing from the zone lookup {path}")
    return zones.withColumn("locationid", col("locationid").cast("bigint")).to(
        schemas.ZONES
    )


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV release of the zone lookup as raw lines with line numbers."""
    return add_line_numbers(spark.read.text(path), lit("release")).drop("document")


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines into typed lookup columns and a `valid` flag, dropping blanks and headers.

    A line is valid if it is well formed, has four fields and starts with an ID of up to 18
    digits. The lookup columns are null for invalid lines.
    """
    line = col("line")
    records = lines.filter((trim(line) != "") & ~starts_with_field(line, "LocationID"))
    parsed_df = records.withColumns(
        dict(zip(schemas.ZONES.names, parse_csv_fields(line, 4)))
    )
    is_valid = coalesce(col("locationid").rlike(r"\A[0-9]{1,18}\z"), lit(False))
    typed_cols = [
        when(is_valid, col(field.name)).cast(field.dataType).alias(field.name)
        for field in schemas.ZONES
    ]
    return parsed_df.select("line_no", "line", is_valid.alias("valid"), *typed_cols)
