"""Test line deduplication against a pure-Python reference implementation on synthetic text."""

import re
from collections import defaultdict

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    make_docs_df,
    make_edge_case_rows,
    get_valid_docs,
)
from tripmill.llm.line_dedup import drop_common_lines
from tripmill.plans.inspection import get_formatted_plan

FOOTER = "All rights reserved by the café at the end of the road"


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in get_valid_docs(rows):
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in get_valid_docs(rows):
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("plan", ["spark", "many_shards"])
def test_keeps_common_lines_only_in_document_with_highest_id(spark, request, plan):
    request.getfixturevalue(plan)
    texts = [FOOTER, f"\v{FOOTER}\r\n\n", f"a\n{FOOTER.title()}\nb", f" {FOOTER}"]
    texts += [FOOTER.upper(), f"\n{FOOTER}", f"{FOOTER}\n{FOOTER}"]
    texts += [f"{'é' * 39}\n{'😀' * 40}\n{'X' * 40}" for _ in range(5)] + ["x" * 40]
    texts += [f"{'y' * 50}\n{'y' * 50}"] * 4
    rows = [
        *enumerate(texts),
        (0, FOOTER),
        (0, f"other\n{FOOTER}"),
        (16, texts[16]),
        *make_edge_case_rows(),
    ]
    result = drop_common_lines(make_docs_df(spark, rows))
    assert_rows_equal(result, reference_line_dedup(rows))
    assert not re.search("Python|Pandas|Arrow", get_formatted_plan(result))


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_docs_df(spark, [])).collect() == []
