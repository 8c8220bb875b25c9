"""Inspect Spark physical plans before and after execution."""

import contextlib
import io
import re

from pyspark.sql import DataFrame

_JOIN_NODE_PATTERN = re.compile(r"^[\s:+\-*]*(\w+Join)\b", re.MULTILINE)


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including AQE changes once `df` has been executed."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def extract_current_plan_tree(plan: str) -> str:
    """Extract the operator tree from a formatted plan, excluding any initial AQE plan."""
    return plan.split("\n\n")[0].split("== Initial Plan ==")[0]


def join_types(plan: str) -> list[str]:
    """Return the join operators in a formatted plan, from top to bottom."""
    return _JOIN_NODE_PATTERN.findall(extract_current_plan_tree(plan))


def input_partitions(scan: DataFrame) -> int:
    """Return the partition count of a file scan. Triggers no job if the plan has no shuffle."""
    return scan.rdd.getNumPartitions()
