"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

# Field names of the struct returned by :func:`document_key`.
DOCUMENT_KEY_FIELDS = ("id_hash", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even with null or duplicate ids."""
    hashes = (xxhash64("doc_id"), xxhash64(text_or_empty()))
    return F.struct(
        *(
            value.alias(name)
            for value, name in zip(hashes, DOCUMENT_KEY_FIELDS, strict=True)
        )
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``translate`` is several times slower than ``lower``, but ``lower`` is only correct for ASCII text.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    ascii_fast_path = when(length(text) == octet_length(text), lower(text))
    return ascii_fast_path.when(text.rlike("[A-Z]"), translated).otherwise(text)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    temp_name = _temp_column_name(df)
    return _unpack_struct(df.withColumn(temp_name, struct), temp_name)


def left_join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``df``, matching the ``key`` expression to the results' ``key`` column.

    Column names in ``df`` cannot collide in the join. Each side gets its own shuffle, so adaptive
    query execution can split a skewed key.
    """
    temp_name = _temp_column_name(df)
    # Project the join key first so that the columns it is derived from need not be shuffled.
    keyed = df.withColumn(f"{temp_name}key", key)
    packed = results.select(F.struct("*").alias(temp_name))
    joined = keyed.join(packed, col(f"{temp_name}key") == col(temp_name)["key"], "left")
    values = col(temp_name).dropFields("key")
    return _unpack_struct(
        joined.withColumn(temp_name, values).drop(f"{temp_name}key"), temp_name
    )


def hash_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest hashes, independent of partitioning.

    Rows are prefiltered by hash so that each task does not have to send ``limit`` rows.
    """
    uniform_hash = pmod(xxhash64(lit(seed), *df.columns), lit(1 << 53)) / (1 << 53)
    fraction = (2 * limit + 100) / max(1, df.count())
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash).limit(limit)


def _temp_column_name(df: DataFrame) -> str:
    return "added".ljust(max(map(len, df.columns)) + 1, "_")


def _unpack_struct(df: DataFrame, struct_name: str) -> DataFrame:
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )
