r"""Format conversations of typed parts as training text with a loss mask, using only Spark SQL.

    <s><|turn|>user<|content|>What is <|image|>?</s><|turn|>assistant<|content|>A <\/s> tag.</s>

Each attachment is replaced by a placeholder, and its reference is stored alongside the text.
Control strings in the text are escaped with a backslash after their first character, so tokenizers
do not treat them as special tokens. A backslash is added even if others are already there, which
makes the escaping reversible.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.llm.content_parts import ATTACHMENT_TYPES, Flattener
from partdemand.llm.frames import valid_text
from partdemand.llm.turn_blocks import assign_blocks

SEGMENT_TURNS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format and the roles whose text contributes to the loss.

    `reserved` lists additional special tokens that are never emitted but are always escaped.
    """

    begin: str = "<s>"
    turn_start: str = "<|turn|>"
    role_end: str = "<|content|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "A control string has two characters or more and no backslash, "
                "and the characters that open control strings occur nowhere else in them."
            )
        if any(
            control.startswith(other) for control, other in permutations(controls, 2)
        ):
            raise ValueError("No control string may begin with another.")

    @property
    def placeholders(self) -> dict[str, str]:
        return {part_type: getattr(self, part_type) for part_type in ATTACHMENT_TYPES}

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openings(escaped=False), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._openings(escaped=True)})\\", "$1")

    def _controls(self) -> list[str]:
        markers = (self.begin, self.turn_start, self.role_end, self.turn_end)
        return [*markers, *self.placeholders.values(), *self.reserved]

    def _openings(self, escaped: bool) -> str:
        """Build a regex that matches the first character of a control string.

        Any number of backslashes may follow that character; `escaped` requires at least one.
        """
        suffixes_by_char: dict[str, list[str]] = {}
        for control in self._controls():
            suffixes_by_char.setdefault(re.escape(control[0]), []).append(
                re.escape(control[1:])
            )
        backslashes = r"\\++" if escaped else r"\\*+"
        return "|".join(
            f"{char}(?={backslashes}(?:{'|'.join(suffixes)}))"
            for char, suffixes in suffixes_by_char.items()
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    flattener: Flattener = Flattener(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows with `conv_id`, `turn`, `role` and `parts` (see `content_parts.PARTS`).

    Conversations are split every `segment_turns` turns, regardless of turn numbering, so very long
    ones are distributed across tasks. Most fit in a single segment. Returns one row per segment:

    - `conv_id`, zero-based `segment`, the conversation's `n_segments` and the segment's `n_turns`;
    - `formatted` and its `loss_spans`, as zero-based, end-exclusive code point offsets. Spans cover
      the text of the loss roles, excluding markers and placeholders;
    - `attachments`, in order: `type`, `uri`, `caption`, `tokens`, and the placeholder's `start`;
    - `n_tokens`: the expanded token count of all parts, plus one per marker and role.

    Null turn numbers sort first, and ties are broken by role, then content. Duplicate rows count as
    separate turns. Null roles, texts and arrays are treated as empty, and a null `conv_id` is a
    valid key. Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_turns = turns.select(
        F.struct("conv_id").alias("key"),
        "turn",
        valid_text("role").alias("role"),
        flattener.visit_all(F.col("parts")).alias("pieces"),
    )
    return _assemble_segments(
        assign_blocks(_render_turns(keyed_turns, template), "key", segment_turns),
        template,
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn's `content`, with loss span and attachment offsets relative to it."""
    placeholders = F.create_map(
        *(F.lit(x) for pair in template.placeholders.items() for x in pair)
    )
    parts, runs = F.col("pieces"), F.col("runs")

    def build_run(lower: Column, upper: Column) -> Column:
        # Concatenate adjacent text parts before escaping, since a control string could span them.
        text = F.array_join(F.slice(parts, lower + 1, upper - lower - 1)["text"], "")
        return F.struct(
            template.escape(text).alias("text"), F.get(parts, upper - 1).alias("next")
        )

    def render_run(run: Column) -> Column:
        return F.concat_ws(
            "", run["text"], F.try_element_at(placeholders, run["next"]["type"])
        )

    def append_next_start(starts: Column, run: Column) -> Column:
        return F.array_append(
            starts, F.element_at(starts, -1) + F.length(render_run(run))
        )

    def build_loss_span(run: Column, start: Column) -> Column:
        span = F.struct(
            start.alias("start"), (start + F.length(run["text"])).alias("end")
        )
        return F.when(
            F.col("role").isin(*template.loss_roles) & (run["text"] != ""), span
        )

    def build_attachment(run: Column, start: Column) -> Column:
        part = run["next"].withField("caption", run["next"]["text"]).dropFields("text")
        return part.withField("start", start + F.length(run["text"]))

    attachment_positions = F.array_compact(
        F.transform(parts, lambda part, i: F.when(part.type != "text", i + 1))
    )
    bounds = F.array_prepend(attachment_positions, 0), F.array_append(
        attachment_positions, F.size(parts) + 1
    )
    with_runs = turns.withColumn("runs", F.zip_with(*bounds, build_run))
    starts = F.aggregate(
        runs, F.array(F.lit(0)).cast("array<bigint>"), append_next_start
    )
    return with_runs.withColumn("starts", starts).select(
        "key",
        "turn",
        template.escape(F.col("role")).alias("role"),
        F.array_join(F.transform(runs, render_run), "").alias("content"),
        F.array_compact(F.zip_with(runs, "starts", build_attachment)).alias(
            "attachments"
        ),
        F.array_compact(F.zip_with(runs, "starts", build_loss_span)).alias(
            "loss_spans"
        ),
        F.expr(
            "aggregate(pieces.tokens, 4L, (total, tokens) -> total + tokens) AS n_tokens"
        ),
    )


def _assemble_segments(rendered_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Concatenate each block's turns into one row, making offsets relative to the segment."""
    header = F.concat(F.lit(template.turn_start), "role", F.lit(template.role_end))
    turn_text = F.concat(header, "content", F.lit(template.turn_end))
    preceding_window = (
        Window.partitionBy("key", "block")
        .orderBy("turn", "role", "content", "attachments")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = len(template.begin) + F.coalesce(
        F.sum(F.length(turn_text)).over(preceding_window), F.lit(0)
    )

    def shift_offsets(column: str, *fields: str) -> Column:
        def shift_item(item: Column) -> Column:
            for field in fields:
                item = item.withField(field, item[field] + F.col("offset"))
            return item

        return F.transform(column, shift_item).alias(column)

    spans = shift_offsets("loss_spans", "start", "end")
    attachments = shift_offsets("attachments", "start")
    turn = F.struct("offset", turn_text.alias("written"), spans, attachments)
    return (
        rendered_turns.withColumn("offset", start + F.length(header))
        .groupBy("key", "block", "n_blocks")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum("n_tokens").alias("tokens"),
        )
        .select(
            "key.conv_id",
            F.col("block").alias("segment"),
            F.col("n_blocks").alias("n_segments"),
            F.size("turns").cast("bigint").alias("n_turns"),
            F.concat_ws("", F.lit(template.begin), "turns.written").alias("formatted"),
            F.flatten("turns.loss_spans").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
            (F.col("tokens") + 1).alias("n_tokens"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into turns, each with a `role` and `parts` (`type` and `text`).

    Text is unescaped, adjacent text parts are merged, and empty ones are dropped. Attachments have
    a null `text`.
    """
    placeholder_pattern = "|".join(map(re.escape, template.placeholders.values()))
    type_by_placeholder = F.create_map(
        *(F.lit(x) for pair in template.placeholders.items() for x in pair[::-1])
    )

    def parse_part(raw_part: Column) -> Column:
        part_type = F.try_element_at(type_by_placeholder, raw_part)
        text = F.when(F.isnull(part_type), template.unescape(raw_part))
        return F.struct(
            F.coalesce(part_type, F.lit("text")).alias("type"), text.alias("text")
        )

    def parse_turn(raw_turn: Column) -> Column:
        role, content = (
            F.split_part(raw_turn, F.lit(template.role_end), F.lit(n)) for n in (1, 2)
        )
        # The turn start marker never occurs in content, so it is a safe delimiter for placeholders.
        delimiter = re.sub(r"[$\\]", r"\\\g<0>", template.turn_start)
        delimited = F.regexp_replace(
            content, placeholder_pattern, f"{delimiter}$0{delimiter}"
        )
        raw_parts = F.array_remove(
            F.split(delimited, re.escape(template.turn_start)), ""
        )
        parts = F.transform(raw_parts, parse_part)
        return F.struct(template.unescape(role).alias("role"), parts.alias("parts"))

    raw_turns = F.split(
        F.replace(formatted, F.lit(template.turn_end)), re.escape(template.turn_start)
    )
    return F.transform(F.filter(raw_turns, lambda _, i: i > 0), parse_turn)


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated in order without a separator."""

    def extract_span(span: Column) -> Column:
        length = span["end"] - span["start"]
        return template.unescape(F.substr(formatted, span["start"] + 1, length))

    return F.array_join(F.transform(spans, extract_span), "")
