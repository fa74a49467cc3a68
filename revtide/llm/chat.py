"""Format conversations for training with a chat template, and compute their loss masks."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    lead,
    lit,
    struct,
    width_bucket,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtide.llm.batches import CHUNK_BYTES
from revtide.llm.frames import join_lookup, text_or_empty
from revtide.llm.templates import TURN_END, compile_template

# Once a conversation reaches this many characters, it continues in a new row after the current turn.
PART_CHARS = 1 << 22

# Conversations with more turns are split into sections of about this many, which are rendered by separate tasks.
SECTION_TURNS = 10_000

FORMATTED_SCHEMA = "conv_id long, first_turn long, part int, formatted string, loss_spans array<struct<start: long, end: long>>"
AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

TAGS = {"turn_start": "<turn>", "text_start": "<text>", "turn_end": "</turn>"}
TAGGED_TEMPLATE_SOURCE = (
    "{% for message in messages %}{{ turn_start + message.role + text_start }}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    "{% else %}{{ message.text }}{% endif %}{{ turn_end }}\n{% endfor %}"
)
_TAGGED_TURN = re.compile(
    "{turn_start}(.*?){text_start}(.*?){turn_end}\n".format(**TAGS), re.DOTALL
)


class ChatTemplate:
    """A compiled chat template that escapes control strings, so roles and texts can't inject them into its output.

    Escaping doubles each backslash and inserts a backslash after the first character of each control string.
    The string then no longer appears verbatim, so a tokenizer can't mistake it for a special token either.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str] = (),
        constants: Mapping[str, object] | None = None,
    ):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "A control string needs two or more characters and no backslash."
            )
        self._render = compile_template(source, constants or {})
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        self._to_escape = re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def parts(
        self,
        messages: Iterable[tuple],
        part_chars: int = PART_CHARS,
        first_turn: int = 0,
        has_more_turns: bool = False,
    ) -> Iterator[tuple[str, list]]:
        """Render ``(role, text)`` pairs, yielding each part's text and its ``(start, end)`` generation spans.

        To render one section of a conversation, pass its ``first_turn`` index and set ``has_more_turns`` if any follow.
        """
        escaped = ((self.escape(role), self.escape(text)) for role, text in messages)
        fragments = []
        spans = []
        length = 0
        is_full = False
        for fragment in self._render(escaped, first_turn, has_more_turns):
            is_full |= fragment == TURN_END and length >= part_chars
            text, is_generated = fragment
            if text and is_full:
                yield "".join(fragments), spans
                fragments = []
                spans = []
                length = 0
                is_full = False
            if text and is_generated:
                start = spans.pop()[0] if spans and spans[-1][1] == length else length
                spans.append((start, length + len(text)))
            fragments.append(text)
            length += len(text)
        yield "".join(fragments), spans


def build_tagged_template() -> ChatTemplate:
    """Build a template that renders a ``<turn>role<text>text</turn>`` line per turn, with assistant-only loss."""
    return ChatTemplate(TAGGED_TEMPLATE_SOURCE, list(TAGS.values()), TAGS)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_tagged(formatted: str) -> list[tuple[str, str]]:
    """Parse the tagged template's output back into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TAGGED_TURN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    part_chars: int = PART_CHARS,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, using the tagged template by default.

    Each conversation becomes one row with its ``formatted`` text and ``loss_spans``, as ``[start, end)`` code point
    offsets. Spark sorts the turns and streams them through the template, so a conversation is never fully buffered:
    one longer than ``part_chars`` continues in adjacent rows, numbered from 0 by ``part``.

    A conversation with more than ``section_turns`` turns is flagged ``is_split`` and distributed across tasks by
    equal-width ranges of ``turn``. Each section has its own ``first_turn`` index and part numbering; concatenating the
    rows in ``first_turn``, ``part`` order gives the full text.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last, turns with the same number share a section and are ordered by role and text, and duplicate rows are kept
    as separate turns.
    """
    template = template or build_tagged_template()
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = schema.names
        rows = []
        buffered_size = 0
        for (conv_id, first_turn, has_more_turns), section in groupby(
            _rows(batches), itemgetter(0, 1, 2)
        ):
            parts = template.parts(
                (row[3:] for row in section), part_chars, first_turn, has_more_turns
            )
            for part, (text, spans) in enumerate(parts):
                rows.append(
                    dict(zip(column_names, (conv_id, first_turn, part, text, spans)))
                )
                buffered_size += len(text) + 100
                if buffered_size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def render_turns(sorted_turns: DataFrame, is_split: bool) -> DataFrame:
        messages = sorted_turns.select(
            "conv_id", "first_turn", "goes_on", "role", "text"
        )
        return messages.mapInArrow(render_partition, FORMATTED_SCHEMA).withColumn(
            "is_split", lit(is_split)
        )

    conv_id = col("conv_id").cast("long")
    rows = turns.select(
        conv_id,
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    short_convs, sections = _split_long_conversations(rows, section_turns)
    unsplit = _partition_and_sort_turns(short_convs, "conv_id").withColumns(
        {"first_turn": lit(0), "goes_on": lit(False)}
    )
    return render_turns(unsplit, False).union(
        render_turns(_partition_and_sort_turns(sections, "conv_id", "first_turn"), True)
    )


def audit_tagged(formatted: DataFrame) -> DataFrame:
    """Parse the tagged template's output into checksums for verifying the round trip and the loss mask.

    For each conversation, return ``n_turns``, the SHA-256 of all roles and texts (each followed by a newline), the
    length and SHA-256 of the unescaped text in the loss spans, and the total formatted length. The parts of an unsplit
    conversation must be adjacent and in order, as ``format_conversations`` returns them. Partial SHA-256 digests can't
    be merged, so the sections of a split conversation are shuffled back together and streamed through a single task.
    """
    schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audits = (
            _audit_conversation(conv_id, parts)
            for conv_id, parts in groupby(_rows(batches), itemgetter(0))
        )
        for rows in batched(audits, 4096):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    def audit_parts(parts: DataFrame) -> DataFrame:
        return parts.select(
            "conv_id", "first_turn", "part", "formatted", "loss_spans"
        ).mapInArrow(audit_partition, AUDIT_SCHEMA)

    regrouped = (
        formatted.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn", "part")
    )
    return audit_parts(formatted.where("NOT is_split")).union(audit_parts(regrouped))


def _split_long_conversations(
    turns: DataFrame, section_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the turns of short conversations, and those of long ones with their section's ``first_turn``/``goes_on``.

    The split relies only on counts, which are partially aggregated before the shuffle and don't read the text column.
    """
    turns = turns.withColumn("conversation", struct("conv_id"))
    n_sections = ceil(count("*") / section_turns).alias("n_sections")
    turn_ranges = turns.groupBy("conversation").agg(
        n_sections, F.min("turn").alias("low"), F.max("turn").alias("high")
    )
    joined = join_lookup(
        turns, turn_ranges.where("n_sections > 1"), "conversation", "turn"
    )

    section_number = coalesce(
        width_bucket("turn", "low", "high", "n_sections"), col("n_sections") + 1
    )
    long_convs = joined.dropna(subset="n_sections").withColumn(
        "section", struct("conv_id", section_number.alias("number"))
    )
    section_window = Window.partitionBy("section.conv_id").orderBy("section.number")
    section_offsets = (
        long_convs.groupBy("section")
        .count()
        .select(
            "section",
            (F.sum("count").over(section_window) - col("count")).alias("first_turn"),
            lead("count").over(section_window).isNotNull().alias("goes_on"),
        )
    )
    return joined.where(col("n_sections").isNull()), join_lookup(
        long_convs, section_offsets, "section", "turn"
    )


def _partition_and_sort_turns(turns: DataFrame, *partition_cols: str) -> DataFrame:
    return turns.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, asc_nulls_last("turn"), "role", "text"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _audit_conversation(conv_id: int | None, parts: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    next_part = None
    for _, first_turn, part, formatted, spans in parts:
        if (first_turn, part) not in (next_part, (n_turns, 0)):
            raise ValueError(
                f"The parts of conversation {conv_id} are apart or out of order."
            )
        next_part = first_turn, part + 1
        for role, text in parse_tagged(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in spans
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
