"""Run a corpus operator from the command line, reading Parquet and writing a new Parquet table."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.decontamination import find_contamination
from tripmill.llm.jaccard_join import near_duplicates
from tripmill.llm.line_dedup import drop_common_lines
from tripmill.llm.mixing import Recipe, mix_sources
from tripmill.llm.packing import pack_documents
from tripmill.llm.revisits import resolve_revisits
from tripmill.llm.substring_dedup import remove_repeated_passages
from tripmill.llm.suffix_dedup import remove_repeated_bytes
from tripmill.llm.toxicity import fit_from_labels, score_toxicity
from tripmill.llm.warc import read_warc
from tripmill.llm.winnowing import WinnowingConfig, fingerprint_documents


def _find_contamination(docs: DataFrame, benchmark: str, **options: int) -> DataFrame:
    """Find word overlap between documents and the items in a Parquet benchmark table."""
    return find_contamination(
        docs, docs.sparkSession.read.parquet(benchmark), **options
    )


def _score_toxicity(docs: DataFrame, labels: str, **options: int) -> DataFrame:
    """Train on the documents labeled in a Parquet table, then score all documents for toxicity."""
    labels_df = docs.sparkSession.read.parquet(labels)
    return score_toxicity(docs, fit_from_labels(docs, labels_df, **options))


def _mix_sources(docs: DataFrame, **recipe: object) -> DataFrame:
    """Resample documents to match target weights, given as a JSON object keyed by source."""
    return mix_sources(docs, Recipe(**recipe))


def _fingerprint_documents(docs: DataFrame, **scheme: int) -> DataFrame:
    """Fingerprint documents by winnowing."""
    return fingerprint_documents(docs, WinnowingConfig(**scheme))


# Command name -> (operator, argument types).
COMMANDS: dict[str, tuple[Callable[..., DataFrame], dict[str, Callable]]] = {
    "repeats": (remove_repeated_bytes, {"--min-length": int}),
    "passages": (remove_repeated_passages, {"--window": int}),
    "lines": (drop_common_lines, {"--min-documents": int, "--min-length": int}),
    "near-copies": (near_duplicates, {"--shingle-words": int, "--threshold": float}),
    "fingerprints": (_fingerprint_documents, {"--gram": int, "--window": int}),
    "contamination": (
        _find_contamination,
        {"benchmark": str, "--window": int, "--block-bytes": int},
    ),
    "toxicity": (_score_toxicity, {"labels": str, "--per-class": int}),
    "mix": (
        _mix_sources,
        {
            "weights": json.loads,
            "--budget": float,
            "--max-epochs": float,
            "--seed": int,
        },
    ),
    "pack": (pack_documents, {"--length": int, "--vocabulary-path": str}),
    "revisits": (resolve_revisits, {}),
}


def parse_arguments(argv: Sequence[str] | None = None) -> dict[str, object]:
    """Parse command-line arguments. Omitted options fall back to the operator's defaults."""
    parser = argparse.ArgumentParser(prog="python -m tripmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (operator, arg_types) in COMMANDS.items():
        summary = operator.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=operator.__doc__
        )
        subparser.add_argument(
            "--input", dest="source", required=True, help="Parquet, or WARC files"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that does not exist yet"
        )
        for flag, arg_type in arg_types.items():
            subparser.add_argument(flag, type=arg_type, default=argparse.SUPPRESS)
    return vars(parser.parse_args(argv))


def run(
    spark: SparkSession, command: str, source: str, output: str, **options: object
) -> None:
    """Apply one of `COMMANDS` to `source` and write the full result to `output` as Parquet."""
    input_df = (
        read_warc(spark, source)
        if command == "revisits"
        else spark.read.parquet(source)
    )
    COMMANDS[command][0](input_df, **options).write.parquet(output)


if __name__ == "__main__":
    given = parse_arguments()
    builder = SparkSession.builder.appName(f"corpus-{given['command']}")
    with builder.config("spark.ui.enabled", "false").getOrCreate() as session:
        run(session, **given)
