"""Mixing sources to target weights by weighted fair queueing, with built-in functions only.

Each source is a queue of its documents, shuffled anew for every epoch. A document's virtual finish
time is the tokens of its queue up to and including it, divided by the source's target. Sorted by
that time, every prefix of the draws has the sources in proportion, and the mix is the longest
prefix within the budget. All running sums are taken over range slices, so no task holds a whole
source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from depotwise.llm.columns import document_key, word_count
from depotwise.operators.joins import lookup_join
from depotwise.operators.running import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from depotwise.storage import materialize


@dataclass(frozen=True)
class DataMixture:
    """The draws that make up a mix of ``docs``."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Each input row's ``draws`` and tokens ``taken``, with its source's size and target."""
        drawn = self.draws.groupBy("row").agg(count("*").alias("draws"))
        draws = zeroifnull("draws")
        return lookup_join(
            self.sizes.join(drawn, "row", "left"), self.targets, "queue"
        ).select(
            "doc_id",
            "queue.source",
            "size",
            "source_size",
            "target",
            draws.alias("draws"),
            (draws * col("size")).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Each draw's ``position`` in the mix, its ``epoch`` and the whole ``document``."""
        rows = self.docs.select(
            _null_safe_source_key(),
            document_key().alias("key"),
            struct("*").alias("document"),
        )
        drawn = self.draws.join(rows.dropDuplicates(["queue", "key"]), ["queue", "key"])
        return drawn.select("position", "epoch", "document")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataMixture:
    """Draw whole documents so that the sources share ``budget`` tokens by their ``weight``.

    ``size`` counts a document's tokens, by default its words, and the budget defaults to the size
    of all documents. A source's target stops at ``max_epochs`` times its size, and the excess is
    shared among the others by weight. A source is behind its share by less than one document.

    Null is a source like any other. A source without a positive weight is not drawn; weights given
    twice add up. Documents without tokens, such as null texts, are never drawn. Repeated rows count
    each, and rows equal in id, source and text stand for one another. Reruns with one ``seed``
    agree.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be positive")
    tokens = word_count(col("text")) if size is None else greatest(size, lit(0))
    measured = docs.select(
        "doc_id",
        _null_safe_source_key(),
        document_key().alias("key"),
        tokens.cast("bigint").alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    sizes = materialize(measured, "sizes")
    if budget is None:
        budget = sizes.agg(zeroifnull(F.sum("size"))).first()[0]
    targets = _compute_token_targets(sizes, weights, budget, max_epochs)

    queued = (
        lookup_join(sizes.drop("doc_id"), targets.select("queue", "target"), "queue")
        .filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "queue", "key"))
    )
    served = sum_before(col("size"))
    timed = with_running_aggregates(
        queued, ["queue"], ["epoch", "lot", "row"], served=served
    ).withColumn("finish", (col("served") + col("size")) / col("target"))
    merged = with_running_aggregates(
        timed, [], ["finish", "lot", "row"], spent=served, position=count_before()
    )
    return DataMixture(
        docs, sizes, targets, merged.filter(col("spent") + col("size") <= budget)
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, by code point and null last, the weights of ``cycle`` in turn."""
    sources = docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    placed = with_running_aggregates(
        sources, [], ["unnamed", "source"], place=count_before()
    )
    weight = lit([float(value) for value in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return placed.select("source", weight.alias("weight"))


def _null_safe_source_key() -> Column:
    """The source in a form that joins on null too."""
    return struct("source").alias("queue")


def _compute_token_targets(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Each source's ``target``: the lesser of its cap and its weight times a common level.

    Sources reach their caps in the order of cap over weight. Capping those before any one source
    and sharing the rest gives a level that is never too high, and right for the first uncapped one.
    """
    given = weights.filter(col("weight") > 0).groupBy(_null_safe_source_key())
    sources = materialize(
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            given.agg(F.sum("weight").cast("double").alias("weight")), "queue", "left"
        )
        .withColumn("cap", col("source_size") * max_epochs),
        "sources",
    )
    weighted = sources.dropna(subset="weight").withColumn(
        "full_at", sources.cap / sources.weight
    )
    all_weight = weighted.agg(zeroifnull(F.sum("weight"))).first()[0]
    filled = with_running_aggregates(
        weighted,
        [],
        ["full_at", "queue"],
        capped_tokens=sum_before(col("cap")),
        capped_weight=sum_before(col("weight")),
    )
    open_weight = greatest(all_weight - col("capped_weight"), "weight")
    level = (
        filled.agg(F.max((budget - col("capped_tokens")) / open_weight)).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), zeroifnull("weight") * level)
    return sources.select("queue", "source_size", target.alias("target"))
