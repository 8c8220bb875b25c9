"""Trip count and revenue queries by date, zone and route."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.trips import DROPOFF_ID, PICKUP_ID, PICKUP_TIME
from tripmill.jobs.experiments import join_experiment
from tripmill.operators import performance, ranking
from tripmill.operators.zones import JOIN_STRATEGIES, name_pickups
from tripmill.queries.sql_parts import CLEAN_TRIPS_CTE, ENRICHED_TRIPS_CTE, TRIP_DATE
from tripmill.sources.tables import read_input_table


def _read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input_table(spark, data_dir, "trips"), read_input_table(
        spark, data_dir, "zones"
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw trips to the zone lookup on pickup location, keeping unmatched trips."""
    trips, zones = _read_trips_and_zones(spark, data_dir)
    return name_pickups(
        trips.select(PICKUP_TIME, PICKUP_ID, DROPOFF_ID, "total_amount"), zones
    )


ENRICH_TRIPS_SQL = """
SELECT tpep_pickup_datetime, pulocationid, dolocationid, total_amount, locationid, borough, zone
FROM trips LEFT JOIN zones ON pulocationid = locationid
"""


def date_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trips and revenue by pickup date and location (shuffle experiment workload)."""
    return performance.date_location_revenue(read_input_table(spark, data_dir, "trips"))


DATE_LOCATION_REVENUE_SQL = f"""
SELECT {TRIP_DATE} AS trip_date, pulocationid, count(*) AS trip_count,
       sum(total_amount) AS total_revenue
FROM trips GROUP BY ALL
"""


def borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join experiment under each strategy; all must give the same revenue per borough."""
    trips, zones = _read_trips_and_zones(spark, data_dir)
    results = [
        join_experiment(trips, zones, variant).labelled() for variant in JOIN_STRATEGIES
    ]
    return reduce(DataFrame.unionByName, results)


BOROUGH_REVENUE_SQL = """
SELECT unnest(['auto', 'shuffle', 'broadcast']) AS variant, *
FROM (SELECT borough, count(*) AS trip_count, sum(total_amount) AS total_revenue
      FROM trips LEFT JOIN zones ON pulocationid = locationid GROUP BY borough)
"""


def skew_safe_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw revenue by zone, avoiding join skew from hot or null pickup IDs."""
    return performance.raw_zone_revenue(*_read_trips_and_zones(spark, data_dir))


SKEW_SAFE_ZONE_REVENUE_SQL = """
SELECT borough, zone, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM trips LEFT JOIN zones ON pulocationid = locationid GROUP BY ALL
"""


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average distance for each pickup and drop-off zone pair."""
    return performance.route_flows(*_read_trips_and_zones(spark, data_dir))


ROUTE_FLOWS_SQL = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone, count(*) AS trip_count,
       sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_trip_distance
FROM clean LEFT JOIN zones p ON pulocationid = p.locationid
           LEFT JOIN zones d ON dolocationid = d.locationid
GROUP BY ALL
"""


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly zone performance with borough and month subtotals and a grand total."""
    return performance.revenue_subtotals(*_read_trips_and_zones(spark, data_dir))


REVENUE_SUBTOTALS_SQL = f"""
WITH {ENRICHED_TRIPS_CTE}
SELECT CASE grouping(trip_month, borough, zone)
         WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       trip_month, borough, zone, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip
FROM named GROUP BY ROLLUP (trip_month, borough, zone) HAVING count(*) > 0
"""


def top_zones_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones by trip count per borough and day, with trip shares."""
    return performance.busiest_zones(*_read_trips_and_zones(spark, data_dir))


TOP_ZONES_BY_DAY_SQL = f"""
WITH {ENRICHED_TRIPS_CTE}
SELECT trip_date, borough,
       row_number() OVER (PARTITION BY trip_date, borough
                          ORDER BY count(*) DESC, zone NULLS FIRST)::INT AS position,
       zone, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_date, borough) AS trip_share
FROM named GROUP BY trip_date, borough, zone QUALIFY position <= 3
"""


def location_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips per location with rolling 7-day totals and the count a week earlier."""
    return performance.weekly_trend(read_input_table(spark, data_dir, "trips"))


LOCATION_WEEKLY_TREND_SQL = f"""
WITH {CLEAN_TRIPS_CTE},
days AS (SELECT pulocationid, trip_date, count(*) AS n, sum(total_amount) AS revenue
         FROM clean GROUP BY ALL)
SELECT d.pulocationid, d.trip_date, d.n AS trip_count, d.revenue AS total_revenue,
       sum(w.n)::BIGINT AS trips_7d, sum(w.revenue) AS revenue_7d,
       coalesce(b.n, 0) AS trips_week_before
FROM days d
JOIN days w ON w.pulocationid = d.pulocationid AND d.trip_date - w.trip_date BETWEEN 0 AND 6
LEFT JOIN days b ON b.pulocationid = d.pulocationid AND b.trip_date = d.trip_date - 7
GROUP BY ALL
"""


def location_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 total amounts per location, which are robust to outliers."""
    return ranking.total_percentiles(read_input_table(spark, data_dir, "trips"))


LOCATION_TOTAL_PERCENTILES_SQL = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT pulocationid, n AS trip_count, totals[(50 * n + 99) // 100] AS p50_total,
       totals[(90 * n + 99) // 100] AS p90_total, totals[(99 * n + 99) // 100] AS p99_total,
       totals[n] AS max_total
FROM (SELECT pulocationid, count(*) AS n, list(total_amount ORDER BY total_amount) AS totals
      FROM clean WHERE isfinite(total_amount) GROUP BY pulocationid)
"""


def trip_rank_in_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trips by total amount within each pickup location."""
    return ranking.rank_in_location(read_input_table(spark, data_dir, "trips"))


TRIP_RANK_IN_LOCATION_SQL = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT tpep_pickup_datetime, pulocationid, total_amount, count(*) OVER place AS location_trips,
       avg(total_amount) OVER place AS location_avg_total,
       rank() OVER (place ORDER BY total_amount DESC) AS total_rank
FROM clean WHERE isfinite(total_amount) WINDOW place AS (PARTITION BY pulocationid)
"""
