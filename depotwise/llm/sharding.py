"""Randomly shuffle a table into shards of equal row counts, using only built-in functions.

This is a two-pass external shuffle. Seeded hashes distribute the records uniformly into buckets
that fit in memory, and each bucket is shuffled with Fisher-Yates. Concatenating the buckets gives a
uniformly random permutation of the whole table, which is then split into shards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    first,
    get,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from depotwise.llm.columns import bind_once
from depotwise.operators.joins import explode_with_index
from depotwise.operators.running import sum_before, with_running_aggregates
from depotwise.storage import materialize

# Per-record memory overhead, excluding its values, while its bucket is shuffled.
_RECORD_OVERHEAD_BYTES = 512
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def shuffle_into_shards(
    df: DataFrame, shards: int = 8, seed: int = 0, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive zero-based ``slot`` in that shard.

    Shard row counts differ by at most one. The order depends on the row values, ``seed`` and
    ``bucket_bytes`` (the mean bucket size), but not on the input partitioning. Any value may be
    null or long. Duplicate rows are retained and placed independently; numbering them takes a
    second shuffle, which only runs if there are duplicates. The input is read twice and must be
    deterministic.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    serialized = df.select(struct("*").alias("record")).withColumn(
        "json", to_json("record", _LOSSLESS_JSON_OPTIONS)
    )
    records = serialized.select(
        "record",
        unhex(sha2("json", 256)).alias("digest"),
        (octet_length("json") + _RECORD_OVERHEAD_BYTES).alias("bytes"),
    )
    copy_count = F.count("*").alias("copy")
    bytes_sum = F.sum("bytes").alias("bytes")
    digest_stats = materialize(
        records.groupBy("digest").agg(copy_count, bytes_sum), "census"
    )
    totals = (F.sum("copy"), F.max("copy"), F.sum("bytes"))
    num_rows, max_copies, total_bytes = digest_stats.agg(
        *map(zeroifnull, totals)
    ).first()
    if max_copies <= 1:
        records = records.withColumn("copy", lit(1).cast("bigint"))
    else:
        deduplicated = records.groupBy("digest").agg(
            copy_count, first("record").alias("record")
        )
        records, digest_stats = (
            explode_with_index(counts_df, "copy", max_copies)
            for counts_df in (deduplicated, digest_stats)
        )

    num_buckets = max(1, -(-total_bytes // bucket_bytes))
    bucket = pmod(xxhash64(lit(seed), "digest", "copy"), lit(num_buckets)).alias(
        "bucket"
    )
    bucket_sizes = digest_stats.groupBy(bucket).agg(F.count("*").alias("records"))
    offsets = with_running_aggregates(
        bucket_sizes, [], ["bucket"], offset=sum_before(col("records"))
    )
    shuffled = _shuffle_within_buckets(
        records.select(bucket, "digest", "copy", "record"), offsets, seed
    )

    # Shard ``s`` starts at position ``ceil(s * num_rows / shards)``.
    shard = _int_div(col("position") * shards, max(1, num_rows))
    slot = col("position") - _int_div(shard * num_rows + shards - 1, shards)
    sharded_record = (
        col("record").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return shuffled.select(sharded_record.alias("record")).select("record.*")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` to a new ``path`` and read it back.

    Each shard is a ``shard=<n>`` partition directory of Parquet files with rows sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(count: Column, draw: Callable[[Column], Column]) -> Column:
    """Return the final index of each of ``count`` elements; step ``i`` swaps ``i`` and ``draw(i)``.

    ``draw(i)`` is at most ``i``. Swapping in an immutable array would copy it at every step, so
    each element's moves are traced instead. Step ``i`` makes two moves: move ``i`` takes element
    ``i`` to ``draw(i)``, and move ``count + i`` takes the displaced element to ``i``. An element
    moves again when a later step draws its index, and pointer doubling finds its last move.
    """

    def build_moves(
        destination_fn: Callable[[Column], Column], first_move_id: Column
    ) -> Column:
        return transform(
            sequence(lit(0), count - 1),
            lambda i: struct(
                destination_fn(i).alias("place"),
                i.alias("step"),
                (first_move_id + i).alias("move"),
            ),
        )

    def link_moves(sorted_moves: Column) -> Column:
        def link_to_successor(move: Column, index: Column) -> Column:
            next_move = get(sorted_moves, index + 1)
            displacement_id = when(
                next_move["place"] == move["place"], count + next_move["step"]
            )
            successor_id = displacement_id.otherwise(move["move"]).alias("following")
            return struct(
                move["move"].alias("move"), successor_id, move["place"].alias("place")
            )

        return sort_array(transform(sorted_moves, link_to_successor))

    def resolve_final_indices(links: Column) -> Column:
        doubling_rounds = sequence(lit(0), ceil(log2(count)))
        last_move_ids = aggregate(
            doubling_rounds,
            links["following"].cast("array<int>"),
            lambda successors, _: transform(
                successors, lambda move_id: successors[move_id]
            ),
        )
        return transform(
            F.slice(last_move_ids, 1, count), lambda move_id: links[move_id]["place"]
        )

    insertions = build_moves(lambda step: draw(step).cast("int"), lit(0))
    displacements = build_moves(lambda step: step, count)
    return bind_once(
        bind_once(sort_array(concat(insertions, displacements)), link_moves),
        resolve_final_indices,
    )


def _shuffle_within_buckets(
    bucketed: DataFrame, offsets: DataFrame, seed: int
) -> DataFrame:
    """Shuffle each bucket and return every ``record`` with its global ``position``."""

    def draw_swap_index(step: Column) -> Column:
        return pmod(xxhash64(lit(seed), "bucket", step), step + 1)

    def compare_sort_keys(a: Column, b: Column) -> Column:
        return (a["ticket"] > b["ticket"]).cast("int") - (
            a["ticket"] < b["ticket"]
        ).cast("int")

    entry = struct(struct("digest", "copy").alias("ticket"), "record")
    return (
        bucketed.repartition("bucket")
        .groupBy("bucket")
        .agg(array_sort(collect_list(entry), compare_sort_keys).alias("entry"))
        .join(offsets, "bucket")
        .withColumn("place", fisher_yates(col("records").cast("int"), draw_swap_index))
        .select("offset", inline(arrays_zip("entry", "place")))
        .select("entry.record", (col("offset") + col("place")).alias("position"))
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
