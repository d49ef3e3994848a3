"""URL allowlist and blocklist filtering by host and path, using only built-in Spark functions.

Each URL is exploded into the host-suffix and path-prefix combinations that could match a rule.
These candidates are equi-joined to the rules on the first four bytes of their SHA-256, and matches
are verified against the full digest. The cost per URL is thus independent of the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    inline,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from depotwise.llm.columns import ascii_lower, expand_struct, left_join_results
from depotwise.operators.joins import broadcast_if_small, lookup_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_DIGITS = 8
_BYTES_PER_RULE = 160


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (``verdict``, ``host``, ``path``) rules."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rules_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def split_url(url: Column) -> Column:
    """Parse a URL into a struct of lowercase ``host`` and ``path``.

    Both fields are empty if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties going to the longer host and then to ``block``. If no
    rule matches, as with a null or malformed URL, ``rule`` is null and the verdict is ``default``.
    Every row gets a verdict, including duplicates. A rule without a path matches every path, and
    one without a host matches nothing. Rules with a null verdict are ignored; any other verdict
    outside :data:`VERDICTS` raises ``ValueError``.
    """
    rules_df = rules_df.filter(col("verdict").isNotNull() & (col("host") != "")).select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    rule_text = concat("host", "path")
    path_length = F.length("path")
    stats = rules_df.agg(
        zeroifnull(F.max(size(split("host", r"\.")))).alias("labels"),
        collect_set(path_length).alias("lengths"),
        collect_set(when(~col("path").endswith("/"), path_length)).alias(
            "open_lengths"
        ),
        zeroifnull(F.sum(octet_length(rule_text) + _BYTES_PER_RULE)).alias("bytes"),
        count_if(~col("verdict").isin(*VERDICTS)).alias("unknown"),
    ).first()
    if stats.unknown or default not in VERDICTS:
        raise ValueError(f"a verdict must be one of {VERDICTS}")

    precedence = struct(
        F.length(rule_text), F.length("host"), "verdict", rule_text.alias("rule")
    )
    hashed_df = _with_digest_prefix(
        rules_df.select(_host_path_digest(), precedence.alias("precedence"))
    )
    lookup_df = broadcast_if_small(
        hashed_df.withColumnRenamed("digest", "rule_digest"), stats.bytes
    )

    url_key = split_url(col("url"))
    candidates_df = (
        pages_df.select(url_key.alias("key"))
        .withColumn("host", explode(_host_suffixes(col("key.host"), stats.labels)))
        .withColumn(
            "path",
            explode(_path_prefixes(col("key.path"), stats.lengths, stats.open_lengths)),
        )
    )
    best_match_df = (
        lookup_join(
            _with_digest_prefix(candidates_df.select("key", _host_path_digest())),
            lookup_df,
            "prefix",
        )
        # With ``==``, the optimizer would make the full digest part of the join key.
        .filter(col("digest").startswith(col("rule_digest")))
        .groupBy("key")
        .agg(F.max("precedence").alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )
    result_df = left_join_results(
        expand_struct(pages_df, url_key), struct("host", "path"), best_match_df
    )
    return result_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _host_suffixes(host: Column, max_labels: int) -> Column:
    suffixes = (
        substring_index(host, ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    )
    return array_distinct(array(*suffixes).cast("array<string>"))


def _path_prefixes(
    path: Column, lengths: list[int], no_slash_lengths: list[int]
) -> Column:
    """Return the prefixes of ``path`` that have the same length as some rule's path.

    A prefix must end in ``/`` unless a rule path of that length has no trailing slash.
    """

    def is_candidate(length: Column) -> Column:
        at_boundary = length.isin(no_slash_lengths) | (
            substring(path, length, 1) == "/"
        )
        return (length <= F.length(path)) & at_boundary

    prefix_lengths = F.filter(lit(sorted(lengths)).cast("array<int>"), is_candidate)
    return transform(prefix_lengths, lambda length: left(path, length))


def _host_path_digest() -> Column:
    # Hosts never contain "?", so this separator keeps ("a", "b/") and ("ab", "/") from colliding.
    return sha2(concat_ws("?", "host", "path"), 256).alias("digest")


def _with_digest_prefix(df: DataFrame) -> DataFrame:
    prefix = conv(substring("digest", 1, _PREFIX_DIGITS), 16, 10).cast("bigint")
    return df.withColumn("prefix", prefix)
