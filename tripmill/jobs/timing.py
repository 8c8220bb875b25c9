"""Time Spark jobs and report their results."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripmill.plans.inspection import get_formatted_plan
from tripmill.plans.lineage import checkpoint
from tripmill.sources.run_log import append_run
from tripmill.sources.tables import overwrite_table

log = logging.getLogger(__name__)

# A DataFrame, or a factory for one if building it triggers jobs that must also be timed.
Workload = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class TimedRun:
    """A single run of an experiment variant. Reading `result` does not recompute it."""

    experiment: str
    variant: str
    elapsed_sec: float
    result: DataFrame
    plan: str
    output_files: int
    notes: str = ""
    facts: Mapping[str, object] = field(default_factory=dict)
    output: str | None = None

    def summary(self) -> dict[str, object]:
        """Return the experiment, variant, elapsed time, output file count and custom metrics."""
        return {
            "experiment": self.experiment,
            "variant": self.variant,
            "elapsed_sec": f"{self.elapsed_sec:.3f}",
            "output_files": self.output_files,
            **self.facts,
        }

    def with_facts(self, **facts: object) -> "TimedRun":
        """Log custom metrics and return a copy of the run that includes them."""
        log.info("%s, variant %s, found %s", self.experiment, self.variant, facts)
        return replace(self, facts={**self.facts, **facts})

    def append_to(self, run_log: str | None) -> "TimedRun":
        """Append this run to the `run_log` directory, if one is given."""
        if run_log:
            row = (
                self.experiment,
                self.variant,
                self.elapsed_sec,
                self.output_files,
                self.notes,
            )
            append_run(self.result.sparkSession, run_log, *row)
        return self

    def labelled(self, column: str = "variant") -> DataFrame:
        """Return the result with the variant name as its first column."""
        return self.result.select(lit(self.variant).alias(column), "*")


def time_query(
    experiment: str, variant: str, workload: Workload, notes: str = ""
) -> TimedRun:
    """Time a query by checkpointing its small result. A `count` would allow column pruning."""
    return _time_action(experiment, variant, workload, checkpoint, notes)


def time_write(
    experiment: str,
    variant: str,
    workload: Workload,
    output: str,
    *partition_by: str,
    notes: str,
) -> TimedRun:
    """Time computing `workload` and overwriting the Parquet table at `output` with the result."""
    run = _time_action(
        experiment,
        variant,
        workload,
        lambda df: overwrite_table(df, output, *partition_by),
        notes,
    )
    return replace(run, output=output)


def _time_action(
    experiment: str,
    variant: str,
    workload: Workload,
    action: Callable[[DataFrame], DataFrame],
    notes: str,
) -> TimedRun:
    start_time = time.perf_counter()
    df = workload if isinstance(workload, DataFrame) else workload()
    result = action(df)
    elapsed_sec = time.perf_counter() - start_time
    log.info("%s, variant %s, took %.3f s", experiment, variant, elapsed_sec)
    num_files = len(result.inputFiles())
    return TimedRun(
        experiment,
        variant,
        elapsed_sec,
        result,
        get_formatted_plan(df),
        num_files,
        notes,
    )
