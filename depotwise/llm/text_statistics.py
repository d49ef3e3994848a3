"""Document-level statistics for text quality filtering in any space-delimited language."""

from __future__ import annotations

import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_PUNCTUATION = ".,;:?'\"()-"
# Each class yields one statistic: the fraction of the text's bytes that belong to it.
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PUNCTUATION
    ),
}
_BYTE_CLASS_MASKS = np.array(
    [[chr(b) in chars for b in range(256)] for chars in _BYTE_CLASSES.values()]
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')
_SHORT_WORD_BYTES = 3
# Count distinct words per window of this size, since the type-token ratio drops with text length.
_WINDOW_WORDS = 100

STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "words",
    "bytes_per_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def compute_text_statistics(text: bytes) -> tuple[float, ...]:
    """Return the statistics of a UTF-8 text in :data:`STATISTIC_NAMES` order; all 0 if empty."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.lower().split()
    word_counts = Counter(words)
    windows = (
        words[i : i + _WINDOW_WORDS] for i in range(0, len(words), _WINDOW_WORDS)
    )
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    per_word = 1 / max(1, len(words))
    per_line = 1 / max(1, len(lines))
    return (
        *(_BYTE_CLASS_MASKS @ byte_counts / max(1, len(text))).tolist(),
        len(words),
        per_word * sum(map(len, words)),
        per_word
        * sum(
            count
            for word, count in word_counts.items()
            if len(word) <= _SHORT_WORD_BYTES
        ),
        per_word * sum(len(set(window)) for window in windows),
        per_word * max(word_counts.values(), default=0),
        per_word * sum(map(eq, words, words[1:])),
        per_line * len(words),
        per_line * len(set(lines)),
        per_line * sum(line.endswith(_SENTENCE_ENDS) for line in lines),
    )


def text_statistics(utf8_col: Column) -> Column:
    """Return a struct with the :data:`STATISTIC_NAMES` fields for a non-null binary column."""

    @arrow_udf(", ".join(f"{name} double" for name in STATISTIC_NAMES))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        values = np.array([compute_text_statistics(text.as_py()) for text in texts])
        return pa.StructArray.from_arrays(
            list(values.reshape(-1, len(STATISTIC_NAMES)).T), STATISTIC_NAMES
        )

    # Mark as nondeterministic so the optimizer cannot inline the UDF in a filter and run it twice.
    return statistics_udf.asNondeterministic()(utf8_col)
