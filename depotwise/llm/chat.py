"""Formatting conversations of typed content parts for training, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from depotwise.llm.chat_template import (
    PART_SEPARATOR,
    ROLE_END,
    TURN_END,
    TURN_START,
    PartFlattener,
    content_part,
    escape,
    parse_turns,
    placeholder,
    unescape,
)
from depotwise.llm.columns import expand_struct
from depotwise.operators.joins import broadcast_if_small
from depotwise.operators.running import sum_before, with_running_aggregates
from depotwise.storage import materialize

TRAINED_ROLE = "assistant"

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "parts")
_SEGMENT_KEY_COLUMNS = ("conversation", "segment", "is_cut")
# The four markers and the role.
_TOKENS_PER_TURN = 5
# About what a turn's markers or a placeholder take.
_MARKUP_BYTES = 32


def add_text_parts(conversations: DataFrame) -> DataFrame:
    """Give rows with a plain ``text`` the column ``parts``."""
    return conversations.withColumn(
        "parts", array(content_part("text", text=col("text")))
    )


def format_conversations(
    turns: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    segment_bytes: int = 1 << 18,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``parts`` with the chat template.

    Returns one row per ``conv_id`` and ``segment``. A conversation is one segment, 0, unless it is
    longer than ``segment_bytes``; then it ``is_cut`` between turns, and no task sees all of it. The
    other columns are

    - ``formatted``, the text, with ``n_turns`` and ``n_tokens`` once placeholders are expanded;
    - ``loss_spans``, the ``start`` and ``stop`` in code points of each of the assistant's texts;
    - ``attachments``, each with its placeholder's ``number`` from 1, its ``kind``, ``uri`` and
      ``tokens``, and the placeholder's ``start``.

    Turns without a number come last. Tied and repeated turns all stay, ordered by role and content.
    Null roles, texts and parts are empty, and rows without an id form one conversation.
    """
    parts = when(size("parts") > 0, col("parts")).otherwise(array(lit(None)))
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        parts.alias("parts"),
        _turn_bytes().alias("bytes"),
    )
    segments = _assemble_segments(
        _render_parts(_assign_segments(rows, segment_bytes), flattener)
    )
    return segments.select("conversation.conv_id", *segments.columns[1:])


def parse_segments(segments: DataFrame) -> DataFrame:
    """Add what formatted segments say: their parsed ``turns`` and the unescaped ``loss_text``."""

    def under(span: Column) -> Column:
        start, stop = (span[edge].cast("int") for edge in ("start", "stop"))
        return unescape(substring("formatted", start + 1, stop - start))

    loss_text = array_join(transform("loss_spans", under), "")
    return segments.withColumns(
        {"turns": parse_turns(col("formatted")), "loss_text": loss_text}
    )


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what was formatted, to audit it against its source.

    ``turns_sha256`` covers each turn's role and text, each ended by a line break. A digest cannot
    be computed in parts, so this audit brings the segments of a cut conversation together again.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = parse_segments(segments).withColumn("lines", array_join(lines, ""))

    def digest(column: str) -> Column:
        sent = (
            when(col("is_cut"), col(column)).otherwise(sha2(column, 256)).alias("sent")
        )
        whole = array_join(
            sort_array(collect_list(struct("segment", sent)))["sent"], ""
        )
        return when(bool_or("is_cut"), sha2(whole, 256)).otherwise(whole)

    return parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        digest("lines").alias("turns_sha256"),
        F.sum(length("loss_text")).alias("loss_chars"),
        digest("loss_text").alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )


def _turn_bytes() -> Column:
    def add(total: Column, part: Column) -> Column:
        return total + zeroifnull(octet_length(part["text"])) + _MARKUP_BYTES

    content = aggregate("parts", lit(0).cast("bigint"), add)
    return greatest(content, lit(_MARKUP_BYTES)) + zeroifnull(octet_length("role"))


def _assign_segments(turns: DataFrame, limit: int) -> DataFrame:
    """Add ``segment``: how many times ``limit`` bytes of its conversation come before a turn."""
    sizes = turns.groupBy("conversation").agg(F.sum("bytes").alias("bytes"))
    long = materialize(
        sizes.filter(col("bytes") > limit).select("conversation"), "long"
    )
    whole = turns.withColumns({"segment": lit(0).cast("bigint"), "is_cut": lit(False)})
    if not (count := long.count()):
        return whole
    long = broadcast_if_small(long, 64 * count)
    # As the last order column, ``row`` lets a range boundary fall between repeated turns.
    cut = turns.join(long, "conversation", "left_semi")
    cut = cut.withColumn("row", monotonically_increasing_id())
    before = sum_before(col("bytes"))
    cut = with_running_aggregates(
        cut, ["conversation"], [*_TURN_SORT_COLUMNS, "row"], before=before
    )
    cut = cut.withColumns(
        {"segment": floor(col("before") / limit), "is_cut": lit(True)}
    )
    return whole.join(long, "conversation", "left_anti").unionByName(
        cut.drop("row", "before")
    )


def _render_parts(turns: DataFrame, flattener: PartFlattener) -> DataFrame:
    """Per part, its ``body``, where that will ``start``, and the marked-up ``piece``."""
    in_segment = Window.partitionBy(*_SEGMENT_KEY_COLUMNS)
    placed = turns.withColumn(
        "place", row_number().over(in_segment.orderBy(*_TURN_SORT_COLUMNS))
    )
    exploded = placed.select("*", size("parts").alias("count"), posexplode("parts"))
    parts = expand_struct(exploded, flattener.visit(col("col")))

    so_far = in_segment.orderBy("place", "pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    opening = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    closing = when(col("pos") == col("count") - 1, TURN_END).otherwise("")
    earlier = F.sum(length("piece")).over(so_far) - length("piece")
    return (
        parts.withColumn("number", count_if(col("kind") != "text").over(so_far))
        .withColumn("lead", when(col("pos") == 0, opening).otherwise(PART_SEPARATOR))
        .withColumn("body", coalesce("text", placeholder(col("kind"), col("number"))))
        .withColumn("piece", concat("lead", "body", closing))
        .withColumn("start", earlier + length("lead"))
    )


def _assemble_segments(pieces: DataFrame) -> DataFrame:
    def in_order(condition: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    is_text = col("kind") == "text"
    turns = count_if(col("pos") == 0)
    is_trained = is_text & (col("role") == TRAINED_ROLE) & (col("body") != "")
    stop = (col("start") + length("body")).alias("stop")
    return pieces.groupBy(*_SEGMENT_KEY_COLUMNS).agg(
        array_join(in_order(lit(True), "start", "piece")["piece"], "").alias(
            "formatted"
        ),
        turns.alias("n_turns"),
        (F.sum("tokens") + _TOKENS_PER_TURN * turns).alias("n_tokens"),
        in_order(is_trained, "start", stop).alias("loss_spans"),
        in_order(~is_text, "number", "kind", "uri", "tokens", "start").alias(
            "attachments"
        ),
    )
