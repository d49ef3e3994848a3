"""A positional inverted index with phrase and proximity search, using only built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    bit_or,
    call_function,
    col,
    count,
    explode,
    first,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from depotwise.llm.columns import (
    DOCUMENT_KEY_FIELDS,
    ascii_lower,
    document_key,
    text_or_empty,
)
from depotwise.operators.joins import broadcast_if_small, lookup_join
from depotwise.storage import MaterializeFn, materialize

# A word is a run of characters other than ASCII control characters, spaces and punctuation. They
# are listed individually so that Java's regex engine uses a lookup table, which beats range checks.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)
# Sentinel term appended after each document's last word.
END_TERM = ""

# Number of a phrase's rarest terms whose posting lists are intersected before the rest are read.
_LEADING_TERMS = 2
_ROW_BYTES = 96


def extract_raw_words(text: Column) -> Column:
    """Tokenize a text into words, preserving case. Index terms are these with A-Z lowercased."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def build_postings(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Return one posting per word and :data:`END_TERM`: ``term``, document key and ``position``.

    Positions are 0-based. If ``terms`` is given, all other words are dropped, since a search for
    those terms does not need them.
    """
    tokens = array_append(extract_raw_words(col("text")), END_TERM)
    words = docs.select(
        document_key().alias("key"), text_or_empty().alias("text")
    ).select("key.*", posexplode(tokens).alias("position", "word"))
    postings = words.select(
        ascii_lower(col("word")).alias("term"), *DOCUMENT_KEY_FIELDS, "position"
    )
    if terms is None:
        return postings
    vocabulary = terms.select("term").union(
        docs.sparkSession.range(1).select(lit(END_TERM))
    )
    return postings.join(_broadcast_if_small(vocabulary.distinct()), "term")


@dataclass(frozen=True)
class PositionalIndex:
    """An index over the materialized output of :func:`build_postings`.

    ``store`` materializes the intermediate tables of a search.
    """

    postings: DataFrame
    store: MaterializeFn = materialize

    def lengths(self) -> DataFrame:
        """Return each document's ``key`` and word count, ``n_words``."""
        end_postings = self.postings.filter(col("term") == END_TERM)
        n_words = F.max("position").cast("bigint").alias("n_words")
        return end_postings.groupBy(struct(*DOCUMENT_KEY_FIELDS).alias("key")).agg(
            n_words
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, a table with a ``phrase`` id and a ``terms`` array.

        A phrase matches at ``start`` if its first term is at that position and every other term is
        at its expected offset or up to ``slop`` words later. With slop, one word may match two
        identical terms. Returns ``phrase``, the document ``key``, ``start``, ``stop`` (exclusive)
        and whether the match is ``exact``.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrase_terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        candidates = self.store(
            self._candidates(self.store(self._rarest(phrase_terms)), slop)
        )

        # Prune the posting lists of common terms to the candidate documents before shuffling them.
        candidate_docs = self.store(candidates.select(*DOCUMENT_KEY_FIELDS).distinct())
        candidate_docs = broadcast_if_small(
            candidate_docs, _ROW_BYTES * candidate_docs.count()
        )
        candidate_postings = self.postings.join(
            candidate_docs, list(DOCUMENT_KEY_FIELDS), "left_semi"
        )

        match_keys = ("phrase", *DOCUMENT_KEY_FIELDS, "start", "length")
        return (
            candidates.join(_broadcast_if_small(phrase_terms), "phrase")
            .withColumn("delay", _explode_slop_offsets(slop))
            .withColumn("position", col("start") + col("offset") + col("delay"))
            .join(candidate_postings, [*DOCUMENT_KEY_FIELDS, "position", "term"])
            .groupBy(*match_keys, "offset")
            .agg(F.min("delay").alias("delay"), F.min("position").alias("position"))
            .groupBy(*match_keys)
            .agg(
                count("*").alias("found"),
                (F.max("position") + 1).alias("stop"),
                (F.max("delay") == 0).alias("exact"),
            )
            .filter(col("found") == col("length"))
            .select(
                "phrase",
                struct(*DOCUMENT_KEY_FIELDS).alias("key"),
                "start",
                "stop",
                "exact",
            )
        )

    def _rarest(self, phrase_terms: DataFrame) -> DataFrame:
        """Select each phrase's rarest terms, dropping phrases with a term that is not indexed."""
        frequencies = self.postings.groupBy("term").agg(count("*").alias("frequency"))
        rarity_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("frequency"), "offset"
        )
        return (
            lookup_join(phrase_terms, frequencies, "term", "left")
            .withColumn("rarity", row_number().over(rarity_window))
            .withColumn("least", first("frequency").over(rarity_window))
            .filter((col("rarity") <= _LEADING_TERMS) & col("least").isNotNull())
            .select(*phrase_terms.columns, "rarity")
        )

    def _candidates(self, rarest_terms: DataFrame, slop: int) -> DataFrame:
        """Intersect the rarest terms' posting lists, each shifted back by its offset in the phrase."""
        full_mask = F.pow(2, least("length", lit(_LEADING_TERMS))) - 1
        term_bit = call_function("shiftleft", lit(1), col("rarity") - 1)
        return (
            self.postings.join(_broadcast_if_small(rarest_terms), "term")
            .withColumn("delay", _explode_slop_offsets(slop))
            .withColumn("start", col("position") - col("offset") - col("delay"))
            .groupBy("phrase", *DOCUMENT_KEY_FIELDS, "start", "length")
            .agg(bit_or(term_bit).alias("lists"))
            .filter(col("lists") == full_mask)
            .select("phrase", *DOCUMENT_KEY_FIELDS, "start")
        )


def _explode_slop_offsets(slop: int) -> Column:
    """Generate one row per allowed shift of the term at ``offset``. The first term never shifts."""
    if not slop:
        return lit(0)
    return explode(sequence(lit(0), when(col("offset") > 0, slop).otherwise(0)))


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small, estimating its size from the ``term`` column."""
    size_bytes = df.agg(zeroifnull(F.sum(octet_length("term") + _ROW_BYTES))).first()[0]
    return broadcast_if_small(df, size_bytes)
