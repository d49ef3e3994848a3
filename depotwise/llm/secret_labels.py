"""Weakly labelled training data for the secret scanner, for a corpus without manual labels.

The corpus provides high-confidence labels: rule matches are secrets, while words and numbers are
not. Synthetic examples cover the rest: common credential formats and similar hard negatives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from depotwise.llm.columns import text_bytes
from depotwise.llm.secret_patterns import sightings

FINDING_SCHEMA = pa.schema(
    {"before": "string", "value": "string", "after": "string", "is_secret": "bool"}
)

# Matches strings where letters and digits rarely alternate: words, versions, addresses and numbers.
_BENIGN_PATTERN = re.compile(
    r"(?:(?:[A-Z]{0,2}[a-z]++|[A-Z]*+)[0-9]*+(?:[+/_.=-]++|$))*+"
)

# In the formats below, ``{name:n}`` expands to n random characters from the named alphabet, and
# ``{name:m-n}`` to between m and n characters.
_ALPHABETS = {
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digit": string.digits,
    "x": "x",
    "X": "X",
    "letter": "aaabcddeeeefghhiiijklmnnnooopqrrsstttuvwxyz",
    "LETTER": "AAABCDDEEEEFGHHIIIJKLMNNNOOOPQRRSSTTTUVWXYZ",
    "prose": "aaabcdeeeefghhiilmnnooprrssttuwéüñ      ,.\nT",
}
_TEMPLATE_FIELD_PATTERN = re.compile(r"\{(\w+):(\d+)(?:-(\d+))?\}")

_SECRET_FORMATS = (
    "ghp_{alnum:36}",
    "glpat-{urlsafe:20}",
    "sk-{alnum:32-48}",
    "sk_live_{alnum:24}",
    "xoxb-{digit:12}-{digit:12}-{alnum:24}",
    "AIza{urlsafe:35}",
    "ASIA{base32:16}",
    "eyJ{urlsafe:17-33}.eyJ{urlsafe:20-60}.{urlsafe:43}",
    "{alnum:16-48}",
    "{base36:24-40}",
    "{base64:40-64}",
    "{base64:22-42}==",
    "{HEX:32-64}",
)
_HARD_NEGATIVE_FORMATS = (
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "{digit:4}-{digit:2}-{digit:2}",
    "{digit:1-3}.{digit:1-3}.{digit:1-3}.{digit:1-3}",
    "{digit:8-18}",
    "v{digit:1}.{digit:1-2}.{digit:1-2}-{letter:2-5}{digit:1}",
    "/{letter:3-8}/{letter:3-9}{digit:0-2}/{letter:4-12}.{letter:2-4}",
    "//{letter:3-9}.{letter:4-9}.com/{letter:2-8}/{digit:1-4}",
    "{letter:3-9}_{letter:3-9}_{letter:3-9}{digit:0-2}",
    "{letter:3-6}{LETTER:1}{letter:4-9}{LETTER:1}{letter:4-9}{digit:0-2}",
    "{LETTER:3-8}_{LETTER:3-8}_{LETTER:3-8}",
    "{LETTER:0-1}{letter:20-44}",
    "{LETTER:20-28}",
    "{x:20-60}",
    "{X:20-60}",
)
# Templates for the text before and after a value.
_CONTEXT_TEMPLATES = (
    ("{prose:0-24} ", " {prose:0-24}"),
    ("{prose:24} ", " {prose:24}"),
    ("{prose:24}\n", "\n{prose:0-24}"),
    ('{prose:12} {letter:3-9} = "', '"\n{prose:24}'),
    ("{prose:12} {letter:3-9}: ", "\n{prose:24}"),
)
_SECRET_CONTEXT_TEMPLATES = (
    *_CONTEXT_TEMPLATES,
    ("{prose:4}\nAuthorization: Bearer ", "\n{prose:24}"),
    ('{prose:12} {letter:3-7}_key = "', '" {prose:24}'),
)


def label_corpus_findings(docs: DataFrame) -> DataFrame:
    """Label the corpus's rule findings as positives and its clearly benign candidates as negatives."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, text, findings, candidates in sightings(batch[0]):
                rows += [
                    (*finding.value.in_context(text), True) for finding in findings
                ]
                examples = (span.in_context(text) for span in candidates)
                rows += [
                    (*example, False)
                    for example in examples
                    if _BENIGN_PATTERN.fullmatch(example[1])
                ]
            yield _to_record_batch(rows)

    return docs.select(text_bytes().alias("text")).mapInArrow(
        label_batches, from_arrow_schema(FINDING_SCHEMA)
    )


def generate_synthetic_findings(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate random examples, split evenly between credential formats and hard negatives."""

    def generate_example(example_id: int) -> tuple[str, str, str, bool]:
        rng = random.Random(f"{seed}/{example_id}")
        is_secret = bool(example_id % 2)

        def expand_field(match: re.Match) -> str:
            length = rng.randint(int(match[2]), int(match[3] or match[2]))
            return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

        value = rng.choice(_SECRET_FORMATS if is_secret else _HARD_NEGATIVE_FORMATS)
        before, after = rng.choice(
            _SECRET_CONTEXT_TEMPLATES if is_secret else _CONTEXT_TEMPLATES
        )
        return (
            *(
                _TEMPLATE_FIELD_PATTERN.sub(expand_field, template)
                for template in (before, value, after)
            ),
            is_secret,
        )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(
                [generate_example(example_id) for example_id in batch["id"].to_pylist()]
            )

    return spark.range(count).mapInArrow(
        generate_batches, from_arrow_schema(FINDING_SCHEMA)
    )


def build_weakly_labelled_findings(docs: DataFrame) -> DataFrame:
    return label_corpus_findings(docs).union(
        generate_synthetic_findings(docs.sparkSession)
    )


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(FINDING_SCHEMA)))
