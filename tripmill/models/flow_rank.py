"""Compute PageRank for locations on the graph of pickup-to-drop-off flows.

Trips are aggregated into weighted edges in one pass. Ranks are proportional to the fixed point at
which each score equals 1 plus the damped contributions from its incoming edges.

Each iteration joins the materialized edges to the scores and sums the contributions. Plain
fixed-point iteration would need a hundred shuffles or more, so each iteration starts from the best
linear combination of the last few results (Anderson acceleration).
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, array_repeat, col, lit

from tripmill.functions.trips import DROPOFF_ID, PICKUP_ID, is_clean
from tripmill.operators.skew import count_by_key
from tripmill.plans.lineage import Workspace, store, workspace

_MIXING_HISTORY_SIZE = 6
# Anderson mixing is fast but may not converge. After this step, fall back to plain fixed-point
# iteration, which is guaranteed to converge.
_LAST_MIXING_STEP = 60


class ConvergenceError(RuntimeError):
    """Raised when the scores do not converge within the iteration limit."""


def flow_rank(
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 300,
) -> DataFrame:
    """Return each location's pickup count, drop-off count and PageRank `score`.

    Scores sum to 1. Iteration stops when their total absolute change is below `tolerance`. Raises
    `ConvergenceError` if that takes more than `max_steps` iterations.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    route_counts = count_by_key(trips.filter(is_clean()), PICKUP_ID, DROPOFF_ID)
    with workspace(trips.sparkSession) as ws:
        routes = ws.materialize(route_counts.toDF("source", "locationid", "trips"))
        locations = ws.materialize(_aggregate_location_flows(routes))
        pickups = locations.select(col("locationid").alias("source"), "trips_out")
        edge_weight = (damping * col("trips") / col("trips_out")).alias("weight")
        edges = routes.join(pickups, "source").select(
            "source", "locationid", edge_weight
        )
        scores = _iterate_until_converged(
            ws.materialize(edges), locations, tolerance, max_steps, ws
        )
        ranks = store(locations.join(scores, "locationid"), total=F.sum("score"))
    return ranks.rows.withColumn("score", col("score") / ranks.measures["total"])


def _aggregate_location_flows(routes: DataFrame) -> DataFrame:
    endpoints = routes.select("source", "trips", lit(0)).union(
        routes.select("locationid", lit(0), "trips")
    )
    grouped = endpoints.toDF("locationid", "trips_out", "trips_in").groupBy(
        "locationid"
    )
    return grouped.agg(
        F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in")
    )


def _iterate_until_converged(
    edges: DataFrame,
    locations: DataFrame,
    tolerance: float,
    max_steps: int,
    ws: Workspace,
) -> DataFrame:
    """Iterate until the scores converge.

    Each location tracks its recent scores in `results` and its recent residuals in `moves`. Every
    iteration is written to the shared checkpoint directory, so losing an executor requires
    recomputing at most one iteration.
    """
    score = col("score")
    lags = range(_MIXING_HISTORY_SIZE)
    zeros = array_repeat(lit(0.0), _MIXING_HISTORY_SIZE)
    state = locations.withColumns({"guess": lit(1.0), "results": zeros, "moves": zeros})
    history = [
        F.slice(array_prepend(name, latest), 1, _MIXING_HISTORY_SIZE).alias(name)
        for name, latest in (("results", score), ("moves", score - col("guess")))
    ]
    residuals = [col("moves")[lag] for lag in lags]
    metrics = {
        "moved": F.sum(F.abs(residuals[0])) / F.sum(F.abs(score)),
        "products": array(*(F.sum(a * b) for a, b in product(residuals, residuals))),
    }
    for step in range(1, max_steps + 1):
        updated_state = state.join(_propagate_scores(edges, state), "locationid")
        checkpoint = ws.store(
            updated_state.select("locationid", score, *history), **metrics
        )
        if not checkpoint.count or checkpoint.measures["moved"] < tolerance:
            return checkpoint.rows.select("locationid", score)
        history_size = (
            min(step, _MIXING_HISTORY_SIZE) if step <= _LAST_MIXING_STEP else 1
        )
        gram_matrix = np.reshape(
            checkpoint.measures["products"], (_MIXING_HISTORY_SIZE, -1)
        )[:history_size, :history_size]
        weights = _solve_mixing_weights(gram_matrix)
        estimate = sum(
            col("results")[lag] * weight for lag, weight in enumerate(weights)
        )
        state = checkpoint.rows.drop("score").withColumn("guess", estimate)
    raise ConvergenceError(f"the scores still moved after {max_steps} steps")


def _propagate_scores(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Compute each location's new `score` as 1 plus the weighted sum of incoming estimates."""
    return (
        edges.join(state.select(col("locationid").alias("source"), "guess"), "source")
        .select("locationid", (col("weight") * col("guess")).alias("score"))
        .union(state.select("locationid", lit(1.0)))
        .groupBy("locationid")
        .agg(F.sum("score").alias("score"))
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the combined residual.

    `gram_matrix` holds the pairwise inner products of the residuals.
    """
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    correlation = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(correlation, scale)
    return (weights / weights.sum()).tolist()
