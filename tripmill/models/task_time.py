"""Estimate task time per MiB of input, shuffle and spill."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop

from tripmill.functions.numbers import MEBIBYTE, add_or_zero
from tripmill.functions.tasks import (
    SHUFFLE_READ_FIELDS,
    TIME_FIELDS,
    duration_ms,
    succeeded,
)
from tripmill.operators.stage_reports import stage_tasks
from tripmill.sources.tables import create_local_dataframe

_TERM_FIELDS = {
    "input_mib": ("input_bytes",),
    "shuffle_read_mib": SHUFFLE_READ_FIELDS,
    "shuffle_write_mib": ("shuffle_write_bytes",),
    "spill_mib": ("disk_spill_bytes",),
}
_MODEL_SCHEMA = "term string, coefficient double, tasks bigint"


def task_time_model(lines: DataFrame) -> DataFrame:
    """Fit an OLS regression of task duration (ms) on I/O volumes over all successful tasks.

    One aggregation computes the means and covariances, so only one row is collected to the driver.
    """
    byte_fields = [field for fields in _TERM_FIELDS.values() for field in fields]
    tasks = stage_tasks(lines, [*TIME_FIELDS, *byte_fields])
    samples = tasks.filter(succeeded() & duration_ms().isNotNull()).select(
        *(
            (add_or_zero(*fields) / MEBIBYTE).alias(term)
            for term, fields in _TERM_FIELDS.items()
        ),
        duration_ms(),
    )
    column_pairs = combinations_with_replacement(samples.columns, 2)
    task_count, means, covariances = samples.agg(
        count("*"),
        array(*map(avg, samples.columns)),
        array(*(covar_pop(*pair) for pair in column_pairs)),
    ).first()
    if task_count == 0:
        return create_local_dataframe(lines.sparkSession, [], _MODEL_SCHEMA)

    upper_triangle = np.zeros((len(means), len(means)))
    upper_triangle[np.triu_indices(len(means))] = covariances
    slopes = _solve_least_squares(upper_triangle + np.triu(upper_triangle, 1).T)
    intercept = means[-1] - slopes @ means[:-1]
    terms = zip(["intercept", *_TERM_FIELDS], [intercept, *slopes])
    rows = [(term, float(coefficient), task_count) for term, coefficient in terms]
    return create_local_dataframe(lines.sparkSession, rows, _MODEL_SCHEMA)


def _solve_least_squares(covariance: np.ndarray) -> np.ndarray:
    """Return the regression slopes of the last variable on the others. Constant features get 0.

    Features are scaled to unit variance so that small-scale ones are not treated as collinear.
    """
    stddev = np.sqrt(np.diag(covariance)[:-1])
    scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    return (
        scale
        * np.linalg.lstsq(correlation, scale * covariance[:-1, -1], rcond=1e-12)[0]
    )
