"""Fault injection helpers that simulate job crashes at critical points."""

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tripmill.sources.storage import children, move, write_text
from tripmill.sources.tables import overwrite_partitions, overwrite_table


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop_while_overwriting(module: str) -> AbstractContextManager:
    """Crash a module's partition overwrite, leaving one partition empty and another replaced."""

    def partial_overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
        first_partition, *other_partitions = sorted(
            df.select(*partition_by).distinct().collect()
        )
        in_second_partition = df[partition_by[0]].isin(
            [values[0] for values in other_partitions[:1]]
        )
        overwrite_partitions(df.filter(in_second_partition), path, *partition_by)
        partition_dir = "/".join(
            f"{name}={value}" for name, value in first_partition.asDict().items()
        )
        overwrite_table(df.limit(0), f"{path}/{partition_dir}", *partition_by)
        raise SimulatedCrash

    return patch(f"{module}.overwrite_partitions", partial_overwrite)


def stop_before_marker(marker: str) -> AbstractContextManager:
    """Crash just before the given marker file is written."""

    def write_or_crash(spark: SparkSession, path: str, text: str = "") -> None:
        if path.endswith(marker):
            raise SimulatedCrash
        write_text(spark, path, text)

    return patch("tripmill.sources.storage.write_text", write_or_crash)


def crash_after_moves(n_moves: int) -> AbstractContextManager:
    """Allow `n_moves` file or directory moves, then crash on the next one."""
    move_counter = count()

    def move_or_crash(spark: SparkSession, source: str, target: str) -> None:
        if next(move_counter) >= n_moves:
            raise SimulatedCrash
        move(spark, source, target)

    return patch("tripmill.sources.storage.move", move_or_crash)


def stop_while_moving(move_no: int) -> AbstractContextManager:
    """Crash directory move `move_no` (1-based) after one file, like a non-atomic object store rename."""
    move_counter = count(1)

    def partial_move(spark: SparkSession, source: str, target: str) -> None:
        if next(move_counter) < move_no:
            return move(spark, source, target)
        first_file = min(
            name for name in children(spark, source) if name.endswith(".parquet")
        )
        move(spark, f"{source}/{first_file}", f"{target}/{first_file}")
        raise SimulatedCrash

    return patch("tripmill.sources.storage.move", partial_move)
