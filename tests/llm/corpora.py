"""Small synthetic corpora and brute-force reference implementations for testing the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.sources.tables import create_local_dataframe, table_path

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """shard bucket count size key start end row node token block position line lines dropped
    text_hash n_words n_rows score spans label weight target copies length _salt _slice""".split()


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, some non-ASCII. Texts with the same seed share a prefix."""
    syllables = "ka lo mé tu rin sa ße vo ne pi".split()
    rng = random.Random(str(seed))
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def mutate_text(text: str, seed: object, n_edits: int) -> str:
    """Apply `n_edits` random edits, each replacing, deleting or extending a word."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [generate_text(rng.random(), 1)], [words[i] + "x"]]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge cases: nulls, blanks, odd whitespace, extreme IDs, duplicate rows and IDs, long text."""
    return [
        (None, generate_text("no id", 150)),
        (None, None),
        (-(2**63), generate_text("no id", 150)),
        (2**63 - 1, "x"),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "no break here \x1c\x00 😀 É é"),
        (9005, generate_text("twice", 120)),
        (9005, generate_text("twice", 120)),
        (9006, generate_text("one of two", 110)),
        (9006, generate_text("other of two", 110)),
        (9007, "\n".join(generate_text(("long", line), 300) for line in range(150))),
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    docs = create_local_dataframe(
        spark, rows, f"doc_id long, text string{schema_suffix}"
    )
    return docs.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    table = pyarrow.parquet.read_table(table_path(data_dir, table_name))
    return [tuple(row.values()) for row in table.to_pylist()]


def get_valid_docs(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Return `(doc_id, text)` pairs in corpus order, dropping null IDs and treating null text as empty."""
    return sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text)


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def runs(items: Sequence, width: int) -> list[Sequence]:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def merge_windows(starts: Iterable[int], width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent fixed-width windows into spans. `starts` must be ascending."""
    spans = []
    for start in starts:
        span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
        spans.append((span_start, start + width))
    return spans


def slices_outside_spans[T: Sequence](
    items: T, spans: list[tuple[int, int]]
) -> list[T]:
    bounds = [0, *(bound for span in spans for bound in span), len(items)]
    return [items[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def reference_repeated_bytes(rows: Rows, window_bytes: int) -> list[tuple]:
    """Return each document's ID, byte length, spans of duplicated windows and remaining bytes."""
    docs = [(doc_id, text.encode()) for doc_id, text in get_valid_docs(rows)]
    window_counts = Counter(
        window for _, data in docs for window in runs(data, window_bytes)
    )
    results = []
    for doc_id, data in docs:
        starts = (
            offset
            for offset, window in enumerate(runs(data, window_bytes))
            if window_counts[window] > 1
        )
        spans = merge_windows(starts, window_bytes)
        results.append(
            (doc_id, len(data), spans, b"".join(slices_outside_spans(data, spans)))
        )
    return results


def reference_jaccard_clusters(
    rows: Rows, shingle_words: int, threshold: str
) -> list[tuple]:
    """Compare all pairs and return each ID with its shingle count, component, link count and row count."""
    texts_by_id = {
        key: [text for _, text in group]
        for key, group in groupby(get_valid_docs(rows), lambda r: r[0])
    }
    shingles = {}
    for doc_id, (text, *_) in texts_by_id.items():
        words = tuple(split_words(ascii_lower(text)))
        shingles[doc_id] = (
            set(runs(words, min(shingle_words, len(words)))) if words else set()
        )
    link_counts, components = Counter(), {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= Fraction(threshold) * len(
            shingles[left_id] | shingles[right_id]
        ):
            link_counts.update([left_id, right_id])
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (
            key,
            len(shingles[key]),
            components[key],
            link_counts[key],
            len(texts_by_id[key]),
        )
        for key in shingles
    ]
