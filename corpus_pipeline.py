"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables, and
processes the full output of the previous stage. Stages preserve all input columns. An empty input
produces an empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from depotwise.llm.decontamination import drop_contaminated
from depotwise.llm.jaccard_join import drop_near_duplicates
from depotwise.llm.quality import drop_low_quality
from depotwise.llm.recipe import (
    read_corpus_table,
    build_quality_classifier,
    build_weighted_mix,
)
from depotwise.llm.sharding import shuffle_into_shards, write_shards
from depotwise.session import build_session
from depotwise.storage import delete_scratch_folders, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Null text counts as empty."""
    return drop_low_quality(
        docs, build_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates or duplicate ids, choosing the smallest id.

    Texts with no words never match as near duplicates. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, treating null as a source of its own.

    Returns one row per draw, so a document can appear up to three times. Texts with no words are
    never sampled.
    """
    return build_weighted_mix(docs).documents().select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including duplicates, into eight shards, setting ``shard`` and ``slot``."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "source", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("target", help="new folder for the shards")
    args = parser.parse_args()
    try:
        write_shards(run(build_session("corpus pipeline"), args.source), args.target)
    finally:
        delete_scratch_folders()


if __name__ == "__main__":
    main()
