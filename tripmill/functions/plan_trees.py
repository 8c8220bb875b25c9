"""Extract join and exchange nodes from the plan tree of a logged SQL event.

A schema cannot describe a tree of unknown depth, and Spark's variant functions are recursive, so
a deep plan overflows the stack and crashes the executor. Instead, the line is tokenized into
brackets and node names, and a single pass separates plan nodes from matches outside the tree.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    concat,
    from_json,
    least,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)


def _key(name: str) -> str:
    """Build a regex for a JSON key and its colon. Any character may be Unicode-escaped."""
    char_patterns = (rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    return rf'"{"".join(char_patterns)}"\s*+:\s*+'


_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# In order: tree root, children array, node name, any other opening bracket, any closing bracket.
_TOKEN_PATTERNS = (
    _key("sparkPlanInfo") + r"\{",
    _key("children") + r"\[",
    _key("nodeName") + _JSON_STRING_PATTERN,
    r"(?::\s*+)?[{\[]",
    r"[}\]]",
)


def extract_joins_and_exchanges(line: Column) -> Column:
    """Return the join and exchange node names under `sparkPlanInfo` in a line of valid JSON."""
    # Also match all other strings, so that brackets and names inside them are skipped.
    tokens = regexp_extract_all(
        line, lit(f"({'|'.join(_TOKEN_PATTERNS)})|{_JSON_STRING_PATTERN}")
    )
    name_tokens = transform(array(array_remove(tokens, "")), _extract_node_names)[0]
    nodes_json = concat(lit("[{"), array_join(name_tokens, "},{"), lit("}]"))
    names = from_json(nodes_json, "array<struct<nodeName string>>")["nodeName"]
    return F.filter(
        names, lambda name: name.endswith("Join") | name.endswith("Exchange")
    )


def _is_node_name(mark: Column) -> Column:
    return mark.endswith('"')


def _extract_node_names(marks: Column) -> Column:
    counters = (lit(0).alias(name) for name in ("place", "depth", "tree_depth"))
    initial_state = struct(*counters, array().cast("array<int>").alias("strays"))

    def filter_plan_nodes(walk: Column) -> Column:
        excluded = walk["strays"]
        return F.filter(
            marks, lambda mark, i: _is_node_name(mark) & ~array_contains(excluded, i)
        )

    return aggregate(marks, initial_state, _consume_token, filter_plan_nodes)


def _consume_token(walk: Column, mark: Column) -> Column:
    """Advance the parser state `walk` by one token, `mark`.

    Of the `depth` open brackets, the outermost `tree_depth` belong to the plan tree. `strays`
    collects the indices of node names found while the two differ. Real logs have no such names.
    """
    index = walk["place"]
    depth = walk["depth"]
    tree_depth = walk["tree_depth"]
    in_tree = depth == tree_depth
    has_key = mark.startswith('"')
    in_node = in_tree & (depth > 1)
    enters_tree = (
        (in_tree & (mark == "{"))
        | (in_node & has_key & mark.endswith("["))
        | ((depth == 1) & has_key & mark.endswith("{"))
    )
    depth = depth + when(_is_node_name(mark), 0).when(
        mark.isin("}", "]"), -1
    ).otherwise(1)
    next_excluded = array_append(walk["strays"], index)
    return struct(
        (index + 1).alias("place"),
        depth.alias("depth"),
        when(enters_tree, depth)
        .otherwise(least(tree_depth, depth))
        .alias("tree_depth"),
        when(_is_node_name(mark) & ~in_node, next_excluded)
        .otherwise(walk["strays"])
        .alias("strays"),
    )
