"""Fuzzy matching of strings within edit distance 1, using only equi-joins.

A single edit affects one segment of a string and leaves the rest, the segment's *context*,
unchanged. Within that segment, a substitution makes both sides equal after deleting the character
at the same position, and an insertion makes the longer side equal to the shorter after deleting
one character. Joining on the context and these deletion variants finds exactly the matches, which
avoids pairwise comparison within a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    left,
    lit,
    overlay,
    right,
    sequence,
    sha2,
    sqrt,
    when,
)

from depotwise.operators.joins import semi_join, lookup_join
from depotwise.storage import materialize

# A longer context is replaced by its SHA-256 digest, which has 64 characters.
_MAX_LITERAL_LENGTH = 63


def match_within_one_edit(probes_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Find each probe's nearest candidate in its block, at edit distance 0 or 1.

    Both inputs have ``block`` and ``text``. Candidates also have a non-null ``choice``, and ties
    are broken by the smallest ``choice``. Returns ``block``, ``text``, ``distance`` and ``choice``
    for each distinct probe that has a match.
    """
    key_cols = ["block", "text"]
    min_choice = F.min("choice").alias("choice")
    unique_candidates_df = materialize(
        candidates_df.groupBy(key_cols).agg(min_choice), "offers"
    )
    joined_df = materialize(
        probes_df.select(key_cols)
        .distinct()
        .join(unique_candidates_df, key_cols, "left"),
        "probed",
    )
    exact_matches_df = joined_df.filter(col("choice").isNotNull())

    # Generate variants only for segments whose context appears on both sides.
    probe_segments_df = _split_into_segments(
        joined_df.filter(col("choice").isNull()).select(key_cols)
    )
    candidate_segments_df = materialize(
        semi_join(
            _split_into_segments(unique_candidates_df),
            probe_segments_df,
            "block",
            "context",
        ),
        "pieces",
    )
    probe_pos = col("gap")
    candidate_pos = col("their_gap")
    candidate_variants_df = (
        _generate_deletion_variants(candidate_segments_df)
        .groupBy("block", "context", "variant", probe_pos.alias("their_gap"))
        .agg(min_choice)
    )
    probe_variants_df = _generate_deletion_variants(
        semi_join(probe_segments_df, candidate_segments_df, "block", "context")
    )
    fuzzy_matches_df = (
        lookup_join(
            probe_variants_df, candidate_variants_df, ["block", "context", "variant"]
        )
        .filter((probe_pos == candidate_pos) | (probe_pos == 0) | (candidate_pos == 0))
        .groupBy(key_cols)
        .agg(lit(1).alias("distance"), min_choice)
    )
    return fuzzy_matches_df.unionByName(exact_matches_df.withColumn("distance", lit(0)))


def _split_into_segments(df: DataFrame) -> DataFrame:
    """Split each string into segments, once for its own length and once for its length plus one.

    Segment boundaries follow the longer string of a pair, so both cases are needed. Short strings
    have two segments. For long strings the count grows with the square root of the length, which
    keeps the total size of both the contexts and the variants well below quadratic.
    """
    text = col("text")
    length = col("length")
    target_length = col("size")
    segment_number = col("number")
    num_segments = least(
        target_length, greatest(lit(2), floor(sqrt(target_length) / 2))
    )
    prefix_length = floor((segment_number - 1) * target_length / num_segments).cast(
        "int"
    )
    suffix_length = (
        target_length - floor(segment_number * target_length / num_segments)
    ).cast("int")
    context = concat_ws(
        "|",
        target_length,
        segment_number,
        left(text, prefix_length),
        right(text, suffix_length),
    )
    digest = when(F.length("context") > _MAX_LITERAL_LENGTH, sha2("context", 256))
    return (
        df.withColumn("length", F.length(text))
        .withColumn("size", explode(array_remove(array(length, length + 1), 0)))
        .withColumn("number", explode(sequence(lit(1), num_segments)))
        .select(
            *df.columns,
            (length < target_length).alias("is_shorter"),
            text.substr(
                prefix_length + 1, length - prefix_length - suffix_length
            ).alias("piece"),
            context.alias("context"),
        )
        .withColumn("context", coalesce(digest, "context"))
    )


def _generate_deletion_variants(segments_df: DataFrame) -> DataFrame:
    """Explode each segment into its single-character deletions, with the position in ``gap``.

    A segment of the shorter string of a pair is returned unchanged, with ``gap`` set to 0.
    """
    segment = col("piece")
    position = col("gap")
    is_shorter = col("is_shorter")
    positions = when(is_shorter, array(lit(0))).otherwise(
        sequence(lit(1), F.length(segment))
    )
    variant = when(is_shorter, segment).otherwise(
        overlay(segment, lit(""), position, 1)
    )
    return segments_df.withColumn("gap", explode(positions)).withColumn(
        "variant", variant
    )
