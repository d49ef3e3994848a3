"""Detect credentials in text using regex rules, plus a character-level CNN for what they miss."""

from __future__ import annotations

from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, floor, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from depotwise.llm.arrays import chunk_by_size
from depotwise.llm.calibration import Calibration, threshold_for_recall
from depotwise.llm.char_cnn import CharCNN
from depotwise.llm.columns import hash_sample, text_bytes
from depotwise.llm.secret_patterns import sightings
from depotwise.storage import scratch_table

MODEL_KIND = "model"

_MODEL_INPUT_COLUMNS = ("before", "value", "after")
_SECRET_FIELDS = {
    "kind": "string",
    "start": "int32",
    "stop": "int32",
    "probability": "double",
    "match_start": "int32",
}
_SECRETS_TYPE = pa.list_(pa.struct(_SECRET_FIELDS))
# Held-out logits are binned with a width of 1/16 and clipped to this absolute value.
_STEPS_PER_LOGIT, _LARGEST_LOGIT = 16, 64


@dataclass(frozen=True)
class SecretScanner:
    network: CharCNN
    calibration: Calibration
    threshold: float

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a ``secrets`` array of ``kind``, ``start``, ``stop`` and ``probability`` structs.

        Offsets are in code points and ``stop`` is exclusive. Results are sorted by start, then by
        kind in rule order. Rule findings are always included, with a null probability. Any other
        candidate that meets the threshold has kind ``model``. Each row is scanned independently and
        in full; null and empty texts have no secrets.

        ``start`` is the offset of the secret value. The last field, ``match_start``, is the offset
        of the full match: the keyword for an assignment, and ``start`` for all other kinds.
        """
        find_secrets_udf = arrow_udf(
            lambda texts: self.find(texts), from_arrow_type(_SECRETS_TYPE)
        )
        return docs.withColumn("secrets", find_secrets_udf(text_bytes()))

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the ``secrets`` for each text in a batch of UTF-8 texts."""
        secrets = [[] for _ in range(len(texts))]
        for block in chunk_by_size(
            sightings(texts), lambda matches: len(matches.text), 1 << 20
        ):
            candidates = [
                (matches, span) for matches in block for span in matches.candidates
            ]
            logits = self.network.logits(
                [span.in_context(matches.text) for matches, span in candidates]
            )
            for matches in block:
                secrets[matches.row] += [
                    (kind, *span, None, match_start)
                    for kind, span, match_start in matches.findings
                ]
            for (matches, span), probability in zip(
                candidates, self.calibration(logits), strict=True
            ):
                if probability >= self.threshold:
                    secrets[matches.row].append(
                        (MODEL_KIND, *span, probability, span.start)
                    )
        return pa.array(
            [sorted(row_secrets, key=itemgetter(1)) for row_secrets in secrets],
            _SECRETS_TYPE,
        )


def train_secret_scanner(
    findings: DataFrame, recall: float = 0.99, max_examples: int = 20_000, seed: int = 0
) -> SecretScanner:
    """Train a scanner on findings with columns ``before``, ``value``, ``after`` and ``is_secret``.

    A quarter of the values are held out. The network is fitted to at most ``max_examples`` of the
    remaining findings, half per class, which are collected to the driver. All held-out findings are
    used for calibration. The threshold is 0.5, or lower if needed to reach the target ``recall``.
    Findings are deduplicated, unlabelled rows are dropped, and null strings are treated as empty.
    """
    labelled = (
        findings.select(*_MODEL_INPUT_COLUMNS, "is_secret")
        .dropna(subset="is_secret")
        .fillna("")
    )
    is_held_out = pmod(xxhash64("value", lit(seed)), lit(4)) == 0
    with scratch_table(labelled.distinct(), "findings") as examples:
        class_dfs = (
            examples.where(~is_held_out & (examples.is_secret == label))
            for label in (False, True)
        )
        train_rows = [
            row
            for df in class_dfs
            for row in hash_sample(df, max_examples // 2, seed).collect()
        ]
        network = CharCNN.fit(
            [row[:3] for row in train_rows], [row[3] for row in train_rows], seed=seed
        )
        logits, labels, counts = _logit_histogram(network, examples.where(is_held_out))
    if not labels.any():
        raise ValueError("too few secrets to hold some out for the threshold")
    calibration = Calibration.fit(logits, labels, counts)
    recall_threshold = threshold_for_recall(
        calibration(logits[labels]), counts[labels], recall
    )
    return SecretScanner(network, calibration, min(0.5, recall_threshold))


def _logit_histogram(network: CharCNN, findings: DataFrame) -> list[np.ndarray]:
    @arrow_udf("double")
    def predict_logit(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        inputs = zip(
            before.to_pylist(), value.to_pylist(), after.to_pylist(), strict=True
        )
        return pa.array(
            np.clip(network.logits(list(inputs)), -_LARGEST_LOGIT, _LARGEST_LOGIT)
        )

    binned_logit = (
        floor(predict_logit(*_MODEL_INPUT_COLUMNS) * _STEPS_PER_LOGIT)
        / _STEPS_PER_LOGIT
    )
    counts = (
        findings.select(binned_logit.alias("logit"), "is_secret")
        .groupBy("logit", "is_secret")
        .count()
    )
    return [column.to_numpy() for column in counts.toArrow().sort_by("logit").columns]
