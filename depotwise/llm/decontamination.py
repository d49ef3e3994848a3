"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from depotwise.llm.columns import (
    ascii_lower,
    document_key,
    text_or_empty,
    left_join_results,
)
from depotwise.llm.postings import PositionalIndex, build_postings, extract_raw_words
from depotwise.operators.joins import broadcast_if_small, lookup_join
from depotwise.storage import MaterializeFn, materialize, scratch_tables

_KEY_BYTES = 96


def build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per n-gram, with its ``item_id``, ``terms`` and their digest as ``phrase``.

    An n-gram is ``window`` consecutive words of an item's ``text``. A shorter item yields a single
    n-gram, and an item with no words yields none.
    """
    if window < 1:
        raise ValueError("window must be positive")
    words = transform(extract_raw_words(text_or_empty()), ascii_lower)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window))
    return (
        benchmark.select("item_id", words.alias("words"))
        .filter(size("words") > 0)
        .select("item_id", explode(ngrams).alias("terms"))
        .withColumn("phrase", unhex(md5(array_join("terms", " "))))
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Add ``n_words``, the ``hit_words`` covered by benchmark n-grams, and the matched ``items``.

    ``hit_words`` and ``items`` are sorted arrays of 0-based word positions and item ids. A match
    may contain up to ``slop`` inserted words; see :meth:`PositionalIndex.search`. Null and empty
    texts have no words and never match. Every row is annotated, including duplicates and rows with
    a null id. An item with a null id contributes to ``hit_words`` but is omitted from ``items``.
    """
    with scratch_tables(docs.sparkSession, "postings") as materialize_fn:
        ngrams = materialize_fn(build_benchmark_ngrams(benchmark, window))
        index, matches = _index_and_search(docs, ngrams, slop, materialize_fn)
        positions = explode(sequence("start", col("stop") - 1)).alias("position")
        hits = (
            matches.select("key", positions)
            .groupBy("key")
            .agg(sort_array(collect_set("position")).alias("hit_words"))
        )
        phrase_items = ngrams.select("phrase", "item_id").distinct()
        items = (
            lookup_join(
                matches.select("key", "phrase").distinct(), phrase_items, "phrase"
            )
            .groupBy("key")
            .agg(sort_array(collect_set("item_id")).alias("items"))
        )
        annotations = materialize(
            index.lengths().join(hits.join(items, "key"), "key", "left"), "marks"
        )
    null_to_empty = {name: coalesce(name, array()) for name in ("hit_words", "items")}
    return left_join_results(docs, document_key(), annotations).withColumns(
        null_to_empty
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows in which :func:`mark_contamination` would find no match, unchanged."""
    with scratch_tables(docs.sparkSession, "postings") as materialize_fn:
        _, matches = _index_and_search(
            docs, build_benchmark_ngrams(benchmark, window), slop, materialize_fn
        )
        contaminated = materialize(matches.select("key").distinct(), "contaminated")
    contaminated = broadcast_if_small(contaminated, _KEY_BYTES * contaminated.count())
    keyed = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed.join(contaminated, "key", "left_anti").select("row.*")


def _index_and_search(
    docs: DataFrame, ngrams: DataFrame, slop: int, materialize_fn: MaterializeFn
) -> tuple[PositionalIndex, DataFrame]:
    phrases = materialize_fn(ngrams.select("phrase", "terms").distinct())
    terms = phrases.select(explode("terms").alias("term"))
    index = PositionalIndex(materialize_fn(build_postings(docs, terms)), materialize_fn)
    return index, materialize_fn(index.search(phrases, slop))
