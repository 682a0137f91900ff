"""Formatting conversations of typed content parts for training, with SQL functions only.

A message is a list of parts. A visitor turns each into text: a text part into its escaped words,
and an image, audio or document part into a placeholder, while recording what the placeholder refers
to and how many tokens it will expand into.
"""

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from crewlens.llm.expressions import let, make_struct, prefix_scan
from crewlens.operators.joins import lookup_join
from crewlens.operators.ranking import with_preceding_totals
from crewlens.runtime.scratch import materialize_table

ASSISTANT = "assistant"
TURNS_PER_SEGMENT = 256

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

PATCH_PIXELS = 28
DEFAULT_IMAGE_PIXELS = 448
AUDIO_TOKENS_PER_SECOND = 25
DEFAULT_AUDIO_SECONDS = 30
TOKENS_PER_PAGE = 512


def _valid_or_default(measure: Column, default: int) -> Column:
    return when((measure > 0) & (measure < 2**31), measure).otherwise(default)


def _image_tokens(part: Column) -> Column:
    across, down = (
        _valid_or_default(part[side], DEFAULT_IMAGE_PIXELS)
        for side in ("width", "height")
    )
    return ceil(across / PATCH_PIXELS) * ceil(down / PATCH_PIXELS)


def _audio_tokens(part: Column) -> Column:
    return ceil(
        _valid_or_default(part["seconds"], DEFAULT_AUDIO_SECONDS)
        * AUDIO_TOKENS_PER_SECOND
    )


def _document_tokens(part: Column) -> Column:
    return _valid_or_default(part["pages"], 1).cast("long") * TOKENS_PER_PAGE


# For each type of attachment, the number of tokens that its placeholder expands into.
MEDIA_TOKENS = {
    "image": _image_tokens,
    "audio": _audio_tokens,
    "document": _document_tokens,
}


class ChatTemplate(NamedTuple):
    r"""A turn is `opening`, the role, `separator`, the content and `closing`.

    Within roles and texts a backslash is doubled, and `\&`, which stands for nothing, is put after
    the first character of every control string. So no text can forge a turn or a placeholder.
    """

    opening: str = "<s>"
    separator: str = "<|content|>"
    closing: str = "</s>"
    # Further control strings: the start of all placeholders, and those of other chat formats.
    reserved: tuple[str, ...] = ("<|", "[INST]", "[/INST]")

    def escape(self, text: Column) -> Column:
        """The text without control strings, also none that the next part could complete."""

        def first_character(control: str) -> str:
            cut_off = [
                re.escape(control[1:end]) + r"\z" for end in range(1, len(control))
            ]
            return f"{re.escape(control[0])}(?={'|'.join([re.escape(control[1:]), *cut_off])})"

        controls = (self.opening, self.separator, self.closing, *self.reserved)
        doubled = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
        return regexp_replace(
            doubled, "|".join(map(first_character, controls)), r"$0\\&"
        )

    def unescape(self, text: Column) -> Column:
        """The text that `escape` was given."""
        return regexp_replace(text, r"\\(?:(\\)|&)", "$1")

    def turns(self, formatted: Column) -> Column:
        """The `role` and `text` of each turn, read back from formatted text."""

        def parsed(turn: Column) -> Column:
            head, text = (
                substring_index(turn, self.separator, side) for side in (1, -1)
            )
            role = substr(head, lit(len(self.opening) + 1))
            return make_struct(role=self.unescape(role), text=self.unescape(text))

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parsed
        )

    def text_under(self, formatted: Column, spans: Column) -> Column:
        """The unescaped text of all spans, with nothing between."""

        def covered(span: Column) -> Column:
            return substring(formatted, span["start"] + 1, span["end"] - span["start"])

        return self.unescape(array_join(transform(spans, covered), ""))


def text_to_parts(text: Column) -> Column:
    """A plain text as the parts of a message."""
    given = {"type": lit("text"), "text": text}
    fields = {
        name: given.get(name, lit(None)).cast(kind)
        for name, kind in PART_FIELDS.items()
    }
    return array(make_struct(**fields))


def segment_index(turn: Column, turns_per_segment: int = TURNS_PER_SEGMENT) -> Column:
    """The segment of its conversation that a turn number falls in."""
    return floor(_turn_sort_key(turn) / turns_per_segment)


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    media_tokens: Mapping[str, Callable[[Column], Column]] = MEDIA_TOKENS,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (structs of PART_FIELDS).

    Returns one row for each `conv_id`, `segment` of `turns_per_segment` turn numbers, and `piece`.
    That is 0, unless repeated or null numbers crowd more turns into a segment, which is then cut
    into pieces counted from 1. So no row has more than `turns_per_segment` turns, and an endless
    conversation is spread over tasks. In order of segment and piece, the texts add up to the whole.

    - `text`, with `n_turns` turns;
    - `loss_spans`: the content of each assistant turn, in half-open code points of that text;
    - `attachments`: `turn`, `part`, `type`, `uri` and `tokens` for each placeholder, in order;
    - `attachment_tokens`: the tokens that all placeholders expand into.

    Null roles, texts and parts are empty, a part of unknown type counts as its text, and missing or
    impossible sizes take the defaults. Rows without turn come last. Rows with the same turn all
    stay, ordered by role and content. Null is a conversation id like any other. Texts are kept
    whole, other columns are ignored, and an empty table gives no rows.
    """

    def visit(part: Column, position: Column) -> Column:
        visited = make_struct(
            content=template.escape(part["text"]), attachment=lit(None)
        )
        reference = {"turn": col("turn"), "part": position, "type": part["type"]}
        for kind, tokens in media_tokens.items():
            attachment = make_struct(**reference, uri=part["uri"], tokens=tokens(part))
            placeholder = make_struct(content=lit(f"<|{kind}|>"), attachment=attachment)
            visited = when(part["type"] == kind, placeholder).otherwise(visited)
        return visited

    turn = let(
        transform(coalesce("parts", array()), visit),
        lambda parts: make_struct(
            place=_turn_sort_key(col("turn")),
            role=template.escape(col("role")),
            content=array_join(parts["content"], ""),
            attachments=array_compact(parts["attachment"]),
        ),
    )
    segment = segment_index(col("turn"), turns_per_segment).alias("segment")
    turns = messages.select("conv_id", segment, turn.alias("message"))
    return _render_segments(_collect_turns(turns, turns_per_segment), template)


def _turn_sort_key(turn: Column) -> Column:
    return coalesce(turn.cast("long"), lit(2**63 - 1))


def _collect_turns(turns: DataFrame, size: int) -> DataFrame:
    """The ordered `turns` of each segment or piece. Counting them first moves no text."""

    def uncut(rows: DataFrame) -> DataFrame:
        in_order = sort_array(collect_list("message")).alias("turns")
        segments = rows.groupBy("conv_id", "segment").agg(in_order)
        return segments.withColumn("piece", lit(0).cast("long"))

    # Unlike the id itself, this key also joins where the id is null.
    key = concat_ws("@", "segment", "conv_id").alias("key")
    counts = turns.groupBy("conv_id", "segment").count()
    crowded = materialize_table(counts.where(col("count") > size).select(key))
    if crowded.isEmpty():
        return uncut(turns)
    few, many = (
        lookup_join(turns.select("*", key), crowded, "key", how, spread_by="message")
        for how in ("left_anti", "left_semi")
    )
    return uncut(few).unionByName(_split_segments(many, size))


def _split_segments(turns: DataFrame, size: int) -> DataFrame:
    """Cut each segment after every `size` turns. Copies of a turn travel as one row and a count."""
    distinct = materialize_table(
        turns.groupBy("key", "conv_id", "segment", "message").count()
    )
    placed = with_preceding_totals(
        distinct, "message", {"before": col("count")}, ["key"]
    )
    start = col("before")
    end = col("before") + col("count")
    piece = col("piece")
    copies = least(end, piece * size) - greatest(start, (piece - 1) * size)
    runs = sort_array(
        collect_list(make_struct(message=col("message"), copies=copies.cast("int")))
    )
    in_order = flatten(
        transform(runs, lambda run: array_repeat(run.message, run.copies))
    )
    reached = sequence(floor(start / size) + 1, ceil(end / size))
    return (
        placed.withColumn("piece", explode(reached))
        .groupBy("conv_id", "segment", "piece")
        .agg(in_order.alias("turns"))
    )


def _render_segments(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    def written(turn: Column) -> Column:
        opening, separator, closing = map(lit, template[:3])
        return concat(opening, turn["role"], separator, turn["content"], closing)

    def loss_spans(ends: Column) -> Column:
        def span(turn: Column, at: Column) -> Column:
            end = ends[at + 1] - len(template.closing)
            content = make_struct(start=end - length(turn["content"]), end=end)
            return when(turn["role"] == ASSISTANT, content)

        return array_compact(transform("turns", span))

    attachments = flatten("turns.attachments")
    tokens = aggregate(attachments["tokens"], lit(0).cast("long"), lambda a, b: a + b)
    return segments.withColumn("written", transform("turns", written)).select(
        "conv_id",
        "segment",
        "piece",
        array_join("written", "").alias("text"),
        F.size("turns").alias("n_turns"),
        let(prefix_scan(transform("written", length)), loss_spans).alias("loss_spans"),
        attachments.alias("attachments"),
        tokens.alias("attachment_tokens"),
    )
