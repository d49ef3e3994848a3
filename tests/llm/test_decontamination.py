from __future__ import annotations

import random

import pytest
from depotwise.llm.columns import document_key
from depotwise.llm.decontamination import drop_contaminated, mark_contamination
from depotwise.llm.postings import PositionalIndex, build_postings
from depotwise.operators import joins
from depotwise.storage import materialize
from tests.compare import to_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_kept,
    make_documents_df,
    prose,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    ("slop", "broadcast_bytes"), [(0, -1), (2, joins.BROADCAST_BYTES)]
)
def test_phrase_and_proximity_search_match_brute_force(
    spark, monkeypatch, slop, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcd", k=rng.randint(0, 60)) for _ in range(20)]
    phrases = [rng.choices("aabcde", k=rng.randint(1, 5)) for _ in range(30)]

    expected = []
    for doc_id, text in enumerate(texts):
        for phrase_id, terms in enumerate(phrases):
            for start in (
                position for position, word in enumerate(text) if word == terms[0]
            ):
                windows = [
                    text[start + i : start + i + slop + 1] for i in range(len(terms))
                ]
                if all(
                    term in window for term, window in zip(terms, windows, strict=True)
                ):
                    offsets = [
                        window.index(term)
                        for term, window in zip(terms, windows, strict=True)
                    ]
                    stop = (
                        start + 1 + max(i + offset for i, offset in enumerate(offsets))
                    )
                    expected.append((doc_id, phrase_id, start, stop, not any(offsets)))

    docs_df = make_documents_df(spark, map(" ".join, texts))
    index = PositionalIndex(materialize(build_postings(docs_df)))
    queries_df = spark.createDataFrame(
        enumerate(phrases), "phrase int, terms array<string>"
    )
    matches_df = index.search(queries_df, slop).join(
        docs_df.withColumn("key", document_key()), "key"
    )
    assert to_multiset(
        matches_df.select("doc_id", "phrase", "start", "stop", "exact")
    ) == to_multiset(expected)
    assert expected


def test_handles_ngram_windows_short_items_and_edge_case_rows(spark):
    items = [(1, "a b c d"), (2, "B, c; d!"), (2, "b c d"), (3, "É x")]
    items += [(None, "z"), (4, "--"), (5, None)]
    rows = [
        (0, "x A-b\nC_d e"),
        (0, "x A-b\nC_d e"),
        (1, "a b x c d"),
        (1, "é x É X"),
        (None, f"{prose(40_000, 0)} z"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "items", "n_words"
    )
    benchmark_df = with_clashing_columns(spark.createDataFrame(items, BENCHMARK_SCHEMA))

    marked_rows = mark_contamination(docs_df, benchmark_df, window=3).collect()
    assert_clashing_columns_kept(marked_rows)
    assert to_multiset(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r["items"]))
        for r in marked_rows
    ) == to_multiset(
        [
            *[(0, 6, (1, 2, 3, 4), (1, 2))] * 2,
            (1, 5, (), ()),
            (1, 4, (2, 3), (3,)),
            (None, 40_001, (40_000,), ()),
            (2, 0, (), ()),
            (3, 0, (), ()),
        ]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, window=3)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [rows[2], *rows[5:]]
    )


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a")]), (["a"], [])])
def test_empty_tables(spark, texts, items):
    marked_df = mark_contamination(
        make_documents_df(spark, texts), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert [row.hit_words for row in marked_df.collect()] == [[]] * len(texts)
