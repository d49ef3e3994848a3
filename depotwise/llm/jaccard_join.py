"""Exact Jaccard similarity join and near-duplicate clustering on parity sketches of word shingles.

1. Sketch every text (:mod:`parity_sketch`). Exact duplicates are treated as one text.
2. Apply a prefix filter. By the pigeonhole principle, two similar texts share one of their
   ``tolerance + 1`` rarest signatures in some size band. Most texts have at least that many unique
   signatures and are pruned here.
3. Bucket the texts by those signatures. Filter each bucket's candidate pairs by size, then by the
   Hamming distance of their folded sketches, and finally verify them on the actual shingles.

Clustering needs far fewer comparisons than the full join. Each text is first compared with its
bucket's most representative member, which connects a cluster of near duplicates in linear time. All
pairs in a bucket that are still unconnected are then compared, so no edge that could change a
component is missed. A passage shared by many dissimilar texts would create a skewed bucket full of
such pairs, so its members are first re-bucketed by single-bit segments, which give a much tighter
bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from depotwise.llm.arrays import SMALL_ARROW_BATCH_CONF
from depotwise.llm.columns import text_bytes
from depotwise.llm.parity_sketch import FOLDED_WORDS, ShingleSimilarity, folded
from depotwise.llm.shared_signatures import find_shared_signatures
from depotwise.operators.components import find_connected_components
from depotwise.operators.joins import (
    BROADCAST_BYTES,
    FANOUT,
    broadcast_if_small,
    lookup_join,
    many_to_many_join,
)
from depotwise.session import session_settings
from depotwise.storage import MaterializeFn, materialize, scratch_tables

_BAND_TYPE = pa.struct(dict.fromkeys(("band", "tolerance", "segments"), pa.int32()))
_SUMMARY_TYPE = pa.struct({"size": pa.int64(), "bands": pa.list_(_BAND_TYPE)})
_KEY_BYTES = 64


def find_similar_pairs(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a (``doc_id``, ``original``) mapping per row.

    Each text is identified by ``original``, the smallest integer id with that text. A pair has the
    columns ``left`` and ``right``, smaller id first, and ``jaccard``. Rows with a null id or no
    words are excluded from both outputs. A cluster of n near duplicates yields about n * n / 2
    pairs, so prefer :func:`find_similarity_components` when only the clusters are needed.
    """
    with _build_bucketed_corpus(docs, similarity) as corpus:
        member = struct("sketch", "size", "folded")
        entries = corpus.store(
            corpus.buckets.join(corpus.sketches.drop("text"), "sketch")
        )
        sides = (entries.select("signature", member.alias(side)) for side in "ab")
        pairs = many_to_many_join(*sides, ["signature"]).where("a.sketch < b.sketch")
        edges = _verify_pairs(
            _filter_candidate_pairs(pairs, similarity), corpus.sketches, similarity
        )
        membership = corpus.members.select("doc_id", "original")
        return materialize(edges.distinct(), "links"), materialize(
            membership, "members"
        )


def find_similarity_components(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    ``component_id`` is the smallest id reachable through similar texts, including the row's own.
    Null and empty texts have no shingles and match nothing. Rows with the same id belong to the
    same component. A row with a null id has no edges and a null component.
    """
    with _build_bucketed_corpus(docs, similarity) as corpus:

        def build_edges(pairs: DataFrame) -> DataFrame:
            return corpus.store(
                _verify_pairs(pairs, corpus.sketches, similarity).drop("jaccard")
            )

        def merge_components(roots: DataFrame, pairs: DataFrame) -> DataFrame:
            new_edges = build_edges(pairs)
            return (
                roots
                if new_edges.isEmpty()
                else find_connected_components(roots.union(new_edges))
            )

        duplicate_edges = corpus.members.select("doc_id", "original")
        roots = find_connected_components(
            build_edges(_pair_with_bucket_leader(corpus.buckets, "typical")).union(
                duplicate_edges
            )
        )
        initial_buckets = corpus.buckets.withColumn("slack", lit(None).cast("bigint"))
        mixed = _find_multi_component_buckets(corpus, initial_buckets, roots)
        if not (skewed_buckets := mixed.where(_exceeds_fanout())).isEmpty():
            refined_buckets = _refine_buckets(corpus, skewed_buckets, similarity)
            roots = merge_components(
                roots, _pair_with_bucket_leader(refined_buckets, "slack")
            )
            remaining = refined_buckets.union(
                mixed.where(~_exceeds_fanout()).select(refined_buckets.columns)
            )
            mixed = _find_multi_component_buckets(corpus, remaining, roots)
        roots = merge_components(
            roots, _filter_candidate_pairs(_unconnected_pairs(mixed), similarity)
        )

        with_roots = corpus.summaries.join(roots, col("doc_id") == col("node"), "left")
        component_id = coalesce("root", "doc_id").alias("component_id")
        components = with_roots.select(
            "doc_id", col("size").alias("n_shingles"), component_id
        )
        return materialize(components, "components")


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one row per component, the one with the smallest id. Rows with a null id are all kept."""
    id_counts = (
        find_similarity_components(docs, similarity)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_root = col("doc_id") == col("component_id")
    duplicate_ids = materialize(
        id_counts.where(~is_root | (col("count") > 1)), "duplicates"
    )
    duplicate_ids = broadcast_if_small(
        duplicate_ids, _KEY_BYTES * duplicate_ids.count()
    )

    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    if (repeated_roots := duplicate_ids.where(is_root)).isEmpty():
        return unique_rows
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked = rows.join(repeated_roots, "doc_id", "left_semi").withColumn(
        "place", row_number
    )
    return unique_rows.union(ranked.where(col("place") == 1).select("row.*"))


@dataclass(frozen=True)
class _BucketedCorpus:
    # The text digest, sketch size and band metadata of each input row.
    summaries: DataFrame
    # Summaries with a non-null id and at least one shingle, plus their ``original`` id.
    members: DataFrame
    # The ``sketch`` ids in each ``signature`` bucket.
    buckets: DataFrame
    # Candidate sketches, with their ``folded`` form and text.
    sketches: DataFrame
    store: MaterializeFn


@contextmanager
def _build_bucketed_corpus(
    docs: DataFrame, similarity: ShingleSimilarity
) -> Iterator[_BucketedCorpus]:
    spark = docs.sparkSession
    digest = unhex(sha2(text_bytes(), 256))
    texts = docs.select("doc_id", digest.alias("digest"), text_bytes().alias("text"))
    with session_settings(spark, SMALL_ARROW_BATCH_CONF), scratch_tables(
        spark, "sketches"
    ) as store:
        summaries = store(_summarize_texts(texts, similarity))
        eligible = summaries.where(col("doc_id").isNotNull() & (col("size") > 0))
        canonical_ids = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("original")
        )
        members = store(lookup_join(eligible, canonical_ids, "digest"))
        sketches = store(
            _build_candidate_sketches(
                members, texts.dropna(subset="doc_id"), similarity
            )
        )
        buckets = store(_select_rarest_signatures(sketches))
        with_text = store(_join_sketch_texts(sketches, texts, similarity))
        yield _BucketedCorpus(summaries, members, buckets, with_text, store)


def _summarize_texts(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    @arrow_udf(from_arrow_type(_SUMMARY_TYPE))
    def summarize(values: pa.Array) -> pa.Array:
        sketches = (similarity.sketch(text.as_py()) for text in values)
        summaries = [
            (
                len(sketch),
                [
                    (*banded[:2], len(banded.signatures))
                    for banded in similarity.banded(sketch)
                ],
            )
            for sketch in sketches
        ]
        return pa.array(summaries, _SUMMARY_TYPE)

    return texts.withColumn("summary", summarize("text")).select(
        "doc_id", "digest", "summary.*"
    )


def _build_candidate_sketches(
    members: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Assign a ``sketch`` id to each text in every band where it could have a match.

    Signatures unique to a text are the rarest, so they fill its prefix first. ``needed`` is the
    number of additional signatures required to reach ``tolerance + 1``.
    """
    is_duplicate = col("doc_id") != col("original")
    segment_count = aggregate("bands.segments", lit(0), lambda acc, x: acc + x)
    total_segments, duplicate_count = members.agg(
        zeroifnull(F.sum(segment_count)), count_if(is_duplicate)
    ).first()
    # Duplicates don't affect correctness here, so drop them only if it avoids shuffling the texts.
    if 2 * _KEY_BYTES * duplicate_count <= BROADCAST_BYTES:
        texts = texts.join(
            broadcast(members.where(is_duplicate)), ["doc_id", "digest"], "left_anti"
        )

    unique_signature_count = col("segments") - F.size("signatures")
    return (
        members.where(~is_duplicate)
        .select("doc_id", "digest", "size", inline("bands"))
        .distinct()
        .join(
            find_shared_signatures(texts, similarity, total_segments),
            ["doc_id", "band"],
        )
        .withColumn("needed", col("tolerance") + 1 - unique_signature_count)
        .where(col("needed") > 0)
        .withColumn("sketch", monotonically_increasing_id())
    )


def _select_rarest_signatures(sketches: DataFrame) -> DataFrame:
    """Bucket each sketch by its rarest signatures. ``typical`` is the fraction of them shared."""
    entries = sketches.select("sketch", explode("signatures").alias("signature"))
    frequencies = entries.groupBy("signature").agg(count("*").alias("holders"))
    sketch_window = Window.partitionBy("sketch")
    tie_break = pmod(xxhash64("sketch"), lit(1 << 30)) / (1 << 30)
    shared_fraction = (count("*").over(sketch_window) + tie_break) / (
        col("tolerance") + 1
    )
    return (
        lookup_join(entries, frequencies, "signature")
        .join(sketches.select("sketch", "needed", "tolerance"), "sketch")
        .withColumn(
            "place", F.row_number().over(sketch_window.orderBy("holders", "signature"))
        )
        .where((col("place") <= col("needed")) & (col("holders") > 1))
        .select("signature", "sketch", shared_fraction.alias("typical"))
    )


def _join_sketch_texts(
    sketches: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_folded_sketches(values: pa.Array) -> pa.Array:
        folded_sketches = [folded(similarity.sketch(text.as_py())) for text in values]
        return pa.array(folded_sketches, pa.list_(pa.int64()))

    candidate_digests = broadcast_if_small(
        sketches.select("digest"), _KEY_BYTES * sketches.count()
    )
    candidate_texts = texts.select("digest", "text").join(
        candidate_digests, "digest", "left_semi"
    )
    with_text = sketches.join(candidate_texts.distinct(), "digest")
    projected = with_text.select("sketch", "doc_id", "digest", "size", "text")
    return projected.withColumn("folded", compute_folded_sketches("text"))


def _pair_with_bucket_leader(buckets: DataFrame, score_col: str) -> DataFrame:
    """Pair each bucket member with the bucket's leader, the member with the highest ``score_col``."""
    leaders = buckets.groupBy("signature").agg(
        F.max(struct(score_col, "sketch"))["sketch"].alias("left")
    )
    pairs = lookup_join(buckets, leaders, "signature").withColumnRenamed(
        "sketch", "right"
    )
    return pairs.where(col("left") != col("right")).select("left", "right").distinct()


def _find_multi_component_buckets(
    corpus: _BucketedCorpus, buckets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of buckets that span more than one component.

    Each row has its ``component``, the bucket's ``largest`` component, and ``outsiders``, the
    number of bucket members outside that largest component.
    """
    buckets = buckets.select("signature", "sketch", "slack")
    sketch_components = corpus.sketches.join(
        roots, col("doc_id") == col("node"), "left"
    ).select("sketch", "size", "folded", coalesce("root", "doc_id").alias("component"))
    bucket_stats = (
        buckets.join(sketch_components, "sketch")
        .groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .where(col("outsiders") > 0)
    )
    return corpus.store(
        lookup_join(buckets, bucket_stats, "signature").join(
            sketch_components, "sketch"
        )
    )


def _exceeds_fanout() -> Column:
    return col("outsiders") > FANOUT


def _refine_buckets(
    corpus: _BucketedCorpus, mixed: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Re-bucket by single bits, such that similar members of different components share a bucket.

    A similar pair shares the bucket of its rarest common bit, so every rarer bit of either text is
    in their symmetric difference. A member's ``slack`` is its share of the allowed difference minus
    those rarer bits. The slacks of two similar texts sum to at least zero.
    """

    @arrow_udf("array<bigint>")
    def get_set_bits(values: pa.Array) -> pa.Array:
        bits = [similarity.sketch(text.as_py()).view(np.int64) for text in values]
        return pa.array(bits, pa.list_(pa.int64()))

    members = (
        mixed.select("sketch", "component").distinct().join(corpus.sketches, "sketch")
    )
    deduplicated = members.groupBy("digest", "component").agg(
        F.min("sketch").alias("sketch")
    )
    bits = deduplicated.join(corpus.sketches, "sketch").select(
        "sketch", "component", "size", explode(get_set_bits("text")).alias("signature")
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    bit_frequencies = bits.groupBy("signature").agg(
        count("*").alias("holders"), is_shared
    )
    shared_bits = corpus.store(bit_frequencies.where("is_shared"))
    shared_bits = broadcast_if_small(shared_bits, _KEY_BYTES * shared_bits.count())

    frequency_window = Window.partitionBy("sketch").orderBy(
        desc("holders"), "signature"
    )
    size = col("size")
    overlap = col("overlap")
    percent = similarity.percent
    slack = (100 - percent) * size - (100 + percent) * (size - overlap)
    buckets = corpus.store(
        lookup_join(bits, shared_bits, "signature")
        .withColumn("overlap", F.row_number().over(frequency_window).cast("bigint"))
        .where(100 * overlap >= percent * size)
        .select("signature", "sketch", slack.alias("slack"))
    )
    max_slack = buckets.groupBy("signature").agg(F.max("slack").alias("most"))
    candidates = lookup_join(buckets, max_slack, "signature").where("slack + most >= 0")
    return corpus.store(candidates.drop("most"))


def _unconnected_pairs(mixed: DataFrame) -> DataFrame:
    """Return pairs of sketches ``a`` and ``b`` that share a bucket but not a component.

    Only members outside a bucket's largest component are on the probe side of the join, so pairs
    within that component are never generated. Pairs in which both slacks are known to be negative
    are skipped too. Large buckets are spread across many tasks.
    """
    member = struct("sketch", "size", "folded", "component")
    # Members with negative slack probe the inverted signature, which indexes only members with
    # non-negative slack. A second join key would also work, but uses far more memory in a hash join.
    signature = col("signature")
    inverted_signature = bitwise_not("signature")
    probe_key = when(col("slack") < 0, inverted_signature).otherwise(signature)
    index_keys = when(
        col("slack") >= 0, array(signature, inverted_signature)
    ).otherwise(array(signature))
    probe_side = mixed.where(col("component") != col("largest"))
    join_fn = (
        lookup_join if mixed.where(_exceeds_fanout()).isEmpty() else many_to_many_join
    )
    return join_fn(
        probe_side.select(probe_key.alias("key"), member.alias("a")),
        mixed.select(explode(index_keys).alias("key"), "largest", member.alias("b")),
        ["key"],
    ).where("a.component < b.component OR b.component = largest")


def _filter_candidate_pairs(
    pairs: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    ordered_ids = least("a.sketch", "b.sketch"), greatest("a.sketch", "b.sketch")
    return (
        pairs.where(_may_be_similar(similarity))
        .select(*ordered_ids)
        .toDF("left", "right")
        .distinct()
    )


def _may_be_similar(similarity: ShingleSimilarity) -> Column:
    """Return whether the structs ``a`` and ``b`` pass the size and Hamming distance filters."""
    a = col("a")
    b = col("b")
    percent = similarity.percent
    hamming = sum(
        bit_count(a["folded"][word].bitwiseXOR(b["folded"][word]))
        for word in range(FOLDED_WORDS)
    )
    size_filter = 100 * least(a["size"], b["size"]) >= percent * greatest(
        a["size"], b["size"]
    )
    return size_filter & (
        (100 + percent) * hamming <= (100 - percent) * (a["size"] + b["size"])
    )


def _verify_pairs(
    pairs: DataFrame, sketches: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the document ids and exact ``jaccard`` similarity of pairs that meet the threshold."""

    @arrow_udf("double")
    def compute_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)
        text_pairs = zip(left_texts, right_texts, strict=True)
        scores = [
            similarity.of(get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in text_pairs
        ]
        return pa.array(scores, pa.float64())

    doc_struct = struct("doc_id", "size", "folded", "text")
    return (
        pairs.join(
            sketches.select(col("sketch").alias("left"), doc_struct.alias("a")), "left"
        )
        .join(
            sketches.select(col("sketch").alias("right"), doc_struct.alias("b")),
            "right",
        )
        .where(_may_be_similar(similarity))
        .select(
            least("a.doc_id", "b.doc_id").alias("left"),
            greatest("a.doc_id", "b.doc_id").alias("right"),
            # Nondeterministic, so the optimizer won't inline the UDF in the filter and run it twice.
            compute_jaccard.asNondeterministic()("a.text", "b.text").alias("jaccard"),
        )
        .where(col("jaccard").isNotNull())
    )
