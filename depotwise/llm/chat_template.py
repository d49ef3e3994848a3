"""The chat template: turn markers, text escaping and content part rendering.

A turn is rendered as ``<s>[INST]role[/INST]content</s>``, with content parts separated by
newlines. An attachment is rendered as a placeholder such as ``<|image_2|>``.

Within a role or text, escaping inserts a backslash after the first character of every control
sequence, including those that already look escaped. This prevents text from injecting a turn or a
placeholder. All other text is unchanged, and removing the backslash restores the original.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    concat,
    lit,
    regexp_count,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<s>[INST]"
ROLE_END = "[/INST]"
TURN_END = "</s>"
PART_SEPARATOR = "\n"

# Schema of a content part. Each type uses a subset of the fields and leaves the others null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Matches the first character of a control sequence and ``{0}``, with a lookahead for any
# backslashes followed by the rest of the sequence.
_ESCAPE_PATTERN = r"([<\[])(?:(?<=<){0}(?=\\*+(?:/?s>|\|))|(?<=\[){0}(?=\\*+/?INST\]))"
# Approximates one text token: a few letters, a few digits, or one other non-whitespace character.
_TEXT_TOKEN_PATTERN = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPE_PATTERN.format(""), r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPE_PATTERN.format(r"\\"), "$1")


def content_part(kind: str, **fields: Column) -> Column:
    """Build a part of the given type, e.g. ``content_part("audio", uri=..., seconds=...)``."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a content part has no field {sorted(unknown)}")
    values = {"type": kind, **fields}
    return struct(
        *(
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with an unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, ROLE_END, 1), lit(len(TURN_START) + 1))
        text = substring_index(turn, ROLE_END, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


class PartVisitor(ABC):
    """Builds an expression that dispatches on part type. Unknown types are treated as documents."""

    def visit(self, part: Column) -> Column:
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part into its ``kind``, escaped ``text``, ``uri`` and ``tokens`` count.

    Text token counts are estimated without a vocabulary. An attachment with a missing or
    non-positive size counts as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def text(self, part: Column) -> Column:
        text = coalesce(part["text"], lit(""))
        return _flat_part_struct(
            "text", regexp_count(text, lit(_TEXT_TOKEN_PATTERN)), text=escape(text)
        )

    def image(self, part: Column) -> Column:
        patch_rows = ceil(_sanitize_size(part["height"]) / self.patch_pixels)
        patch_cols = ceil(_sanitize_size(part["width"]) / self.patch_pixels)
        return _flat_part_struct("image", patch_rows * patch_cols, uri=part["uri"])

    def audio(self, part: Column) -> Column:
        tokens = ceil(_sanitize_size(part["seconds"]) * self.tokens_per_second)
        return _flat_part_struct("audio", tokens, uri=part["uri"])

    def document(self, part: Column) -> Column:
        return _flat_part_struct(
            "document",
            _sanitize_size(part["pages"]) * self.tokens_per_page,
            uri=part["uri"],
        )


def placeholder(kind: Column, number: Column) -> Column:
    return concat(lit("<|"), kind, lit("_"), number.cast("string"), lit("|>"))


def _sanitize_size(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), value).otherwise(1).cast("double")


def _flat_part_struct(
    kind: str, tokens: Column, text: Column | None = None, uri: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(text).cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        tokens.cast("bigint").alias("tokens"),
    )
