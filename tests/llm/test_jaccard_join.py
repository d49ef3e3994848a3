from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import explode

from depotwise.llm import jaccard_join
from depotwise.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from depotwise.llm.parity_sketch import ShingleSimilarity, folded
from depotwise.llm.shared_signatures import find_shared_signatures
from tests.compare import to_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_kept,
    make_documents_df,
    prose,
    with_clashing_columns,
    words,
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(
    texts: list[str | None], shingle_size: int = 5, percent: int = 75
) -> list[tuple]:
    """Return (index, shingle count, component ID) for each text by comparing all pairs."""
    shingle_sets = []
    for text in texts:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(1, len(tokens) - shingle_size + 1)) if tokens else ()
        shingle_sets.append({" ".join(tokens[i : i + shingle_size]) for i in starts})
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingles), label)
        for i, (shingles, label) in enumerate(zip(shingle_sets, labels, strict=True))
    ]


def apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 2)] = words(
            rng.randint(0, 2), rng.random()
        )
    return tokens


@pytest.mark.parametrize("percent", [60, 75, 90, 100])
def test_similar_sets_satisfy_segment_and_hamming_distance_bounds(percent):
    similarity = ShingleSimilarity(2, percent)
    rng = random.Random(percent)
    num_checked = 0
    for size in [*range(1, 140), 250, 260, 510, 1030] * 3:
        tokens = words(size, rng.random())
        variant = apply_random_edits(tokens, rng.randint(0, size // 8), rng)
        texts = [" ".join(version).encode() for version in (tokens, variant)]
        shingle_sets, sketches = map(similarity.shingles, texts), [
            similarity.sketch(t) for t in texts
        ]
        left, right = shingle_sets
        assert [len(left), len(right)] == [len(sketch) for sketch in sketches]
        hamming_distance = np.unpackbits(
            (folded(sketches[0]) ^ folded(sketches[1])).view(np.uint8)
        ).sum()
        assert hamming_distance <= len(left ^ right)
        if similarity.of(left, right):
            left_bands, right_bands = (
                {view.band: view for view in similarity.banded(s)} for s in sketches
            )
            band = min(left_bands.keys() & right_bands.keys())
            common_signatures = np.intersect1d(
                left_bands[band].signatures, right_bands[band].signatures
            )
            for view in (left_bands[band], right_bands[band]):
                assert (
                    common_signatures[0]
                    in np.sort(view.signatures)[: view.tolerance + 1]
                )
            num_checked += 1
    assert num_checked > 50


@pytest.mark.parametrize("fan_out", [4096, 3])
def test_finds_shared_signatures_in_single_or_multiple_passes(spark, fan_out):
    similarity = ShingleSimilarity()
    postings = defaultdict(set)
    texts = [
        f"{prose(20, 'hot')} {prose(20, n // 2)} {prose(n, -n)}".encode()
        for n in range(90)
    ]
    for doc_id, text in enumerate(texts, -3):
        for view in similarity.banded(similarity.sketch(text)):
            for signature in view.signatures.tolist():
                postings[signature].add((doc_id, view.band, signature))
    docs_df = spark.createDataFrame(enumerate(texts, -3), "doc_id bigint, text binary")
    shared_df = find_shared_signatures(
        docs_df, similarity, len(postings), block=300, fan_out=fan_out
    )
    expected = (
        entry for entries in postings.values() if len(entries) > 1 for entry in entries
    )
    assert to_multiset(
        shared_df.select("doc_id", "band", explode("signatures"))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "similarity", [ShingleSimilarity(), ShingleSimilarity(words=1, percent=60)]
)
def test_chains_boilerplate_and_borderline_pairs_match_brute_force(spark, similarity):
    rng, texts = random.Random(3), []
    for size in (3, 9, 30, 66, 70, 131, 260, 520):
        tokens = words(size, size)
        for _ in range(20):
            tokens = apply_random_edits(tokens, rng.randint(0, 1 + size // 18), rng)
            texts.append(" ".join(tokens))
    texts += [
        f"{prose(60, 'boilerplate')} {prose(rng.randint(6, 25), n)}" for n in range(120)
    ]
    texts += [texts[50]] * 100
    rng.shuffle(texts)
    expected = brute_force_components(texts, similarity.words, similarity.percent)
    assert to_multiset(
        find_similarity_components(make_documents_df(spark, texts), similarity)
    ) == to_multiset(expected)


def test_shared_boilerplate_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    rng = random.Random(7)
    passage = prose(124, "passage")
    texts = [f"{passage} {prose(rng.randint(12, 38), n)}" for n in range(1200)]
    # These fall below the threshold against the passage alone and match only the text they extend.
    texts += [f"{text} {prose(9, text)}" for text in sorted(texts, key=len)[-30:]]
    pair_counts = []
    original_unconnected_pairs = jaccard_join._unconnected_pairs

    def spy_unconnected_pairs(*args):
        pairs_df = original_unconnected_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_unconnected_pairs", spy_unconnected_pairs)
    expected = brute_force_components(texts)
    assert len({component for *_, component in expected}) > 300
    assert to_multiset(
        find_similarity_components(make_documents_df(spark, texts))
    ) == to_multiset(expected)
    assert sum(pair_counts) < 10 * len(texts)


def test_threshold_is_inclusive_and_edge_case_texts_have_defined_shingles(spark):
    long_tokens = words(60_000, "long")
    texts = [
        "a b c d e f g",
        "A\tb c  d\ne f g h",
        "p q r s t u",
        "p q r s t u v",
        "Two words",
        "two WORDS",
        "É x",
        "é x",
        None,
        None,
        " \n",
        " \n",
        " ".join(long_tokens),
        " ".join(long_tokens[:50_000]),
    ]
    rows = sorted(find_similarity_components(make_documents_df(spark, texts)).collect())
    assert [row.n_shingles for row in rows] == [
        3,
        4,
        2,
        3,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        59_996,
        49_996,
    ]
    assert [row.component_id for row in rows] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
        12,
    ]


def test_similarity_join_finds_all_similar_pairs_of_distinct_texts(spark):
    rng = random.Random(5)
    similarity = ShingleSimilarity(words=3)
    texts = [
        " ".join(apply_random_edits(words(62, 0), rng.randint(0, 4), rng))
        for _ in range(80)
    ]
    shingle_sets = {
        texts.index(text): similarity.shingles(text.encode()) for text in texts
    }
    scores = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
    ]

    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, [*texts, None]), similarity
    )
    assert to_multiset(pairs_df) == to_multiset(
        score for score in scores if score[2] >= 0.75
    )
    assert to_multiset(members_df) == to_multiset(enumerate(map(texts.index, texts)))


def test_keeps_one_row_per_near_duplicate_group(spark):
    text, other_text = prose(80, 1), prose(80, 2)
    rows = [
        (5, text),
        *[(3, text + " more")] * 2,
        (None, text),
        (7, other_text),
        (8, None),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_clashing_columns_kept(result := deduplicated_df.collect())
    assert to_multiset(row[:2] for row in result) == to_multiset([rows[1], *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(make_documents_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_pigeonhole_filter():
    with pytest.raises(ValueError, match="percent"):
        ShingleSimilarity(percent=50)
