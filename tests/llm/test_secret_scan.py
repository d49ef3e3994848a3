"""Tests for secret scanning. All credentials in this module are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from depotwise.llm import recipe
from depotwise.llm.arrays import sigmoid
from depotwise.llm.calibration import Calibration, threshold_for_recall
from depotwise.llm.char_cnn import CharCNN
from depotwise.llm.secret_labels import (
    generate_synthetic_findings,
    build_weakly_labelled_findings,
)
from depotwise.llm.secret_scan import train_secret_scanner
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_kept,
    make_documents_df,
    prose,
    read_table_rows,
    with_clashing_columns,
)

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def by_rule(text: str, assign_group: int = 2) -> list[tuple[str, int, int]]:
    findings = [
        *(
            ("assign", *m.span(assign_group))
            for m in re.finditer(_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(findings, key=lambda finding: finding[1])


def collect_secrets(scanner, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    secrets_per_text = scanner.find(
        pa.array([text.encode() for text in texts])
    ).to_pylist()
    return [
        [(s["kind"], s["start"], s["stop"]) for s in secrets]
        for secrets in secrets_per_text
    ]


@pytest.fixture(scope="module")
def scanner(spark, small):
    return train_secret_scanner(
        build_weakly_labelled_findings(
            recipe.read_corpus_table(spark, small, "documents")
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCNN(
        {k: v.astype(float) for k, v in CharCNN.untrained().weights.items()}
    )
    frames = rng.integers(0, 128, (4, 88), np.uint8)
    targets = np.array([0.0, 1.0, 1.0, 0.0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = CharCNN(network.weights | {name: network.weights[name] + delta})
        logits = perturbed.forward(frames)[-1]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(frames, targets).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=1e-14
        ), name


def test_calibration_recovers_true_probabilities():
    logits = np.linspace(-8, 8, 33)
    true_probs = sigmoid(0.5 * logits - 1)
    labels = np.repeat([True, False], 33)
    calibration = Calibration.fit(
        np.tile(logits, 2), labels, 10_000 * np.append(true_probs, 1 - true_probs)
    )
    assert calibration(logits) == pytest.approx(true_probs, abs=1e-3)


@pytest.mark.parametrize(
    ("recall", "threshold"), [(0.999, 0.1), (0.95, 0.5), (0.8, 0.9)]
)
def test_threshold_meets_target_recall(recall, threshold):
    assert (
        threshold_for_recall(np.array([0.9, 0.1, 0.5]), np.array([90, 2, 8]), recall)
        == threshold
    )


def test_rule_findings_match_reference_regexes_on_random_input(scanner):
    fragments = ["token", "API_key", "PassWD", "toKen", "=", ":", " ", '"', "é😀", "\n"]
    fragments += ["AKIA", "A1B2C3D4", "0123abcd", "abc", "secret="]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    rule_findings = [
        [s for s in secrets if s[0] != "model"]
        for secrets in collect_secrets(scanner, texts)
    ]
    assert rule_findings == list(map(by_rule, texts))
    assert {secret[0] for secrets in rule_findings for secret in secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_held_out_recall_and_false_positive_rate(spark, scanner):
    rows = generate_synthetic_findings(spark, 2000, seed=1).collect()
    logits = scanner.network.logits([row[:3] for row in rows])
    flagged = scanner.calibration(logits) >= scanner.threshold
    labels = np.array([row.is_secret for row in rows])
    assert flagged[labels].mean() >= 0.98
    assert flagged[~labels].mean() <= 0.02


def test_detects_injected_keys_with_few_false_positives(scanner, large):
    texts = [doc["text"] for doc in read_table_rows(large, "documents")]
    rng = random.Random(1)
    clean_texts = [text for text in texts if not by_rule(text)]
    assert (
        np.mean([bool(secrets) for secrets in collect_secrets(scanner, clean_texts)])
        < 0.001
    )

    hits = []
    for text in clean_texts[:300]:
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 90))
        )
        (findings,) = collect_secrets(scanner, [f"{text[:30]:30} {key} {text[30:]}"])
        hits.append(("model", 31, 31 + len(key)) in findings)
    assert np.mean(hits) >= 0.97


def test_handles_edge_case_rows_and_column_name_collisions(spark, scanner):
    key = "0123456789abcdef" * 2
    long_text = prose(100_000, 0)
    rows = [(1, f"😀 token={key}")] * 2
    rows += [(None, f"{long_text} {key}"), (2, None), (3, ""), (4, "x" * 99_999)]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "secrets"
    )
    scanned_rows = scanner.scan(docs).collect()
    assert_clashing_columns_kept(scanned_rows)
    assert [[secret[:3] for secret in row.secrets] for row in scanned_rows] == [
        *[[("assign", 8, 40), ("hex", 8, 40)]] * 2,
        [("hex", len(long_text) + 1, len(long_text) + 33)],
        *[[]] * 3,
    ]


def test_empty_corpus_trains_and_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        train_secret_scanner(build_weakly_labelled_findings(docs)).scan(docs).collect()
        == []
    )
