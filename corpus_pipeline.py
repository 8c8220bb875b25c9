"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, mix, pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. The
data directory provides the `labels` and `benchmark` tables. All stages except the last return rows
of `docs` unmodified, preserving their schema. Rows with a null `doc_id` are dropped, null text is
treated as empty and retained, and empty input produces empty output. Rows with the same `doc_id`
are kept or dropped together.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.llm.corpus import drop_documents, deduplicate_by_id
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.jaccard_join import near_duplicates
from tripmill.llm.mixing import mix_sources
from tripmill.llm.packing import pack_documents, write_sequences
from tripmill.llm.queries import (
    STANDARD_MIX,
    TOXIC_FROM,
    read_corpus_table,
    fit_toxicity_model,
)
from tripmill.llm.toxicity import score_toxicity
from tripmill.plans.lineage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled documents in `sf_dir`."""
    model = fit_toxicity_model(spark, read_corpus_table(spark, sf_dir), sf_dir)
    return drop_documents(
        docs, score_toxicity(docs, model).filter(col("score") >= TOXIC_FROM)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8), keeping one row with the lowest ID per cluster."""
    clusters = near_duplicates(docs, shingle_words=5, threshold=0.8, count_links=False)
    canonical_docs = drop_documents(
        docs, clusters.filter(col("doc_id") != col("component_id"))
    )
    return deduplicate_by_id(canonical_docs, clusters.filter(col("n_rows") > 1))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )
    return drop_documents(docs, contamination.filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights in `STANDARD_MIX`."""
    return mix_sources(docs, STANDARD_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into sequences of 2,048 token IDs."""
    return pack_documents(docs, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir` and return the packed sequences.

    Intermediate results are written as Parquet to the shared checkpoint directory and read back
    by the next stage, so losing an executor never triggers recomputation of an earlier stage.
    """
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="folder for the packed sequences; it must not exist"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark:
        write_sequences(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
