from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from depotwise.llm.repeats import remove_repeated_substrings
from depotwise.llm.suffix_buckets import Passage, split_into_runs
from depotwise.llm.suffix_sort import DIFFERENCE_COVERS, sort_suffixes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_kept,
    make_documents_df,
    prose,
    with_clashing_columns,
)


def brute_force_removals(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed ranges and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [
            xxhash.xxh3_128_intdigest(text[i : i + min_bytes])
            for i in range(len(text) - min_bytes + 1)
        ]
        for text in encoded_texts
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    results = []
    for text, hashes in zip(encoded_texts, hashes_per_text, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hashes):
            if hash_counts[window_hash] > 1:
                duplicate_mask[start : start + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (list(zip(boundaries[::2], boundaries[1::2], strict=True)), kept_bytes)
        )
    return results


def collect_removals(docs, **options) -> list[tuple[list[tuple[int, int]], bytes]]:
    rows = sorted(
        remove_repeated_substrings(docs, **options).collect(),
        key=lambda row: row.doc_id,
    )
    return [(list(map(tuple, row.removed)), bytes(row.kept_bytes)) for row in rows]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("depth", [1, 3, 12, 30, 60, 130, 400])
def test_suffix_sort_matches_lexicographic_byte_order(depth):
    rng = random.Random(depth)
    pattern = bytearray(rng.choices(b"\0a\xff", k=2 * depth + 5))
    text = b""
    for _ in range(8):
        pattern[rng.randrange(len(pattern))] = rng.choice(b"\0a\xff")
        text += pattern + b"a" * rng.randrange(2 * depth)
    suffixes = np.arange(len(text) - depth + 1)

    order, differs_from_previous = sort_suffixes(text, suffixes, suffixes % 2, depth)

    keys = [(offset % 2, text[offset : offset + depth]) for offset in order]
    assert sorted(order) == list(suffixes)
    assert keys == sorted(keys)
    assert differs_from_previous.tolist() == [
        a != b for a, b in zip([None, *keys], keys, strict=False)
    ]


def test_runs_cover_each_suffix_once_and_equal_suffixes_share_a_bucket():
    shared_text = prose(60, "shared")
    texts = [
        f"{prose(n, n)} {shared_text} {'ab' * n}".encode() for n in (1, 50, 15_000)
    ]
    bucket_by_window, positions = {}, []
    for runs in split_into_runs(
        [Passage(row, 0, text) for row, text in enumerate(texts)], 40, 10
    ):
        for row, start, stop, bucket, _, text in zip(*vars(runs).values(), strict=True):
            assert text == texts[row][start : stop + 39]
            for offset in range(start, stop):
                positions.append((row, offset))
                assert (
                    bucket_by_window.setdefault(
                        texts[row][offset : offset + 40], bucket
                    )
                    == bucket
                )
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 39)
    ]


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    passage = prose(200, 1).replace("é", "e")
    texts = [
        f"1{passage[:400]}2",
        f"3{passage[:400]}4",
        f"5{passage[500:899]}6",
        f"7{passage[500:899]}8",
        passage[500:700],
        passage[700:900],
        "z" * 400,
        "y" * 401,
        None,
        "",
    ]
    removals = collect_removals(make_documents_df(spark, texts))
    assert removals[:2] == [([(1, 401)], b"12"), ([(1, 401)], b"34")]
    assert [spans for spans, _ in removals[2:]] == [
        [],
        [],
        [],
        [],
        [],
        [(0, 401)],
        [],
        [],
    ]


def test_skewed_buckets_and_long_texts_match_brute_force(spark):
    rng = random.Random(2)
    hot_passage = prose(30, "hot")
    common_line = prose(5, "line")
    texts = [
        f"{prose(rng.randint(0, 12), n)} {rng.choice([hot_passage, common_line])} {prose(9, -n)}"
        for n in range(150)
    ]
    long_text = prose(30_000, "long")
    texts += [texts[0]] * 50 + [
        "ab" * 500,
        "é" * 90,
        long_text + long_text[65_500:65_600] + hot_passage,
    ]
    removals = collect_removals(
        make_documents_df(spark, texts), min_bytes=48, block_bytes=1500
    )
    assert removals == brute_force_removals(texts, 48)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    unique_text = prose(20, "own")
    duplicate_text = prose(20, "twice")
    rows = [
        (None, unique_text),
        (1, duplicate_text),
        (1, duplicate_text),
        (1, "éaaaabbbbcccc!"),
        (None, "©aaaabbbbcccc?"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "removed", "kept_text"
    )
    result = remove_repeated_substrings(docs, min_bytes=13).collect()
    assert_clashing_columns_kept(result)
    assert sorted(row.kept_text for row in result) == sorted(
        [unique_text, "", "", "\ufffd!", "\ufffd?"]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
