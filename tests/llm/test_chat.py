"""Tests for the chat template compiler and conversation round trips. All inline turns are synthetic."""

import ast
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from revtide.llm import chat
from revtide.llm.chat import ChatTemplate, audit_tagged, format_conversations
from revtide.llm.queries import read_text_table
from revtide.llm.templates import ForNode, TemplateError, fold, parse
from tests.support import assert_same_rows, collect_rows

TURNS_SCHEMA = "conv_id long, turn int, role string, text string, part string"
MARKUP_TEXT_STRATEGY = st.lists(
    st.sampled_from([*chat.TAGS.values(), *"\\<>/\n😀", "turn", "text", "{{ x }}"])
).map("".join)


def expected_audits(turns_df):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns_df.select(
        "conv_id", "turn", "role", "text"
    ).collect():
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        digests = {
            "turns_sha256": sha256(transcript.encode()).hexdigest(),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
        }
        yield {
            "conv_id": conv_id,
            "n_turns": len(rows),
            "loss_chars": len(loss_text),
            **digests,
        }


def test_renders_conditionals_loop_variables_and_functions():
    source = (
        "{{ bos }}{# a comment #}{% for m in messages %}"
        "{% if m.role == 'system' and loop.first %}[{{ trim(m.text) }}]"
        "{% elif m.role in ('user', 'tool') %}{{ upper(m.role) + '}}' }}{{ loop.index0 + 1 }} {{ m.text or '-' }}"
        "{% else %}{% generation %}{{ m.text }}{{ eos }}{% endgeneration %}{% endif %}"
        "{{ '|' if not loop.last else '.' }}{% endfor %}{% if prompt %}>{% endif %}"
    )
    template = ChatTemplate(
        source, ["</s>"], {"bos": "<s>", "eos": "</s>", "prompt": False}
    )
    ((text, spans),) = template.parts(
        [("system", " hi "), ("user", ""), ("assistant", "a</s>")]
    )
    assert text == r"<s>[hi]|USER}}2 -|a<\/s></s>."
    assert [text[start:end] for start, end in spans] == [r"a<\/s></s>"]


def test_folds_constants_and_eliminates_dead_branches():
    source = "a{{ upper(x + 'c') }}{% if n > 1 %}d{% else %}e{% endif %}"
    source += "{% for m in messages %}{{ x + x + m.text }}{% endfor %}"
    prefix, loop = fold(parse(source), {"x": "b", "n": 2})
    assert prefix.value.value == "aBCd"
    assert (
        isinstance(loop, ForNode) and ast.unparse(loop.body[0].value) == "'bb' + m.text"
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.text.__class__ }}",
        "{{ ''.join }}",
        "{{ open('file') }}",
        "{{ __import__('os') }}",
        "{{ (lambda: 1)() }}",
        "{{ [c for c in m.text] }}",
        "{{ 'a' * 99999999999 }}",
        "{{ 9 ** 9 ** 9 }}",
        "{{ f'{m.text}' }}",
        "{{ m.text[0] }}",
        "{{ unknown }}",
        "{{ 1 + 'a' }}",
        "{{ 1 + }}",
        "{{ m.text",
        "{% if m.text %}",
        "{% endif %}",
        "{% include 'other' %}",
        "{% for n in messages %}{% endfor %}",
    ],
)
def test_rejects_malformed_or_unsafe_templates_at_compile_time(body):
    with pytest.raises(TemplateError):
        ChatTemplate("{% for m in messages %}" + body + "{% endfor %}")


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.just("assistant") | MARKUP_TEXT_STRATEGY, MARKUP_TEXT_STRATEGY),
        max_size=5,
    ),
    st.integers(1, 200),
)
def test_escaping_prevents_turn_injection_and_preserves_loss_mask(messages, part_chars):
    parts = list(chat.build_tagged_template().parts(messages, part_chars))
    assert [turn for text, _ in parts for turn in chat.parse_tagged(text)] == messages
    assert all(
        sum(text.count(tag) for text, _ in parts) == len(messages)
        for tag in chat.TAGS.values()
    )
    loss_texts = [
        chat.unescape(text[start:end]) for text, spans in parts for start, end in spans
    ]
    assert loss_texts == [
        text for role, text in messages if role == "assistant" and text
    ]


def test_sample_conversations_round_trip(spark, data_dir):
    turns_df = read_text_table(spark, data_dir, "conversations")
    assert_same_rows(
        audit_tagged(format_conversations(turns_df)).drop("formatted_chars"),
        expected_audits(turns_df),
    )


def test_returns_formatted_text_and_loss_spans(spark):
    turns_df = spark.createDataFrame(
        [(1, 2, "assistant", "😀 </turn>", ""), (1, 1, "user", "\\", "")], TURNS_SCHEMA
    )
    formatted = (
        "<turn>user<text>\\\\</turn>\n<turn>assistant<text>😀 <\\/turn></turn>\n"
    )
    expected = {
        "conv_id": 1,
        "part": 0,
        "formatted": formatted,
        "loss_spans": [{"start": 47, "end": 57}],
    }
    assert collect_rows(format_conversations(turns_df)) == [
        expected | {"first_turn": 0, "is_split": False}
    ]
    assert not audit_tagged(format_conversations(turns_df.limit(0))).collect()


def test_edge_case_turns_and_multipart_conversations_round_trip(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", None),
        (1, 5, None, "tie"),
        (None, 0, "assistant", ""),
    ]
    rows += [(2, 0, "assistant", "x" * 2_000_000)] * 2 + [
        (3, n, "assistant", f"turn {n}") for n in range(15_000)
    ]
    turns_df = spark.createDataFrame([(*row, "theirs") for row in rows], TURNS_SCHEMA)
    formatted_df = format_conversations(turns_df, part_chars=1000)
    assert_same_rows(
        audit_tagged(formatted_df).drop("formatted_chars"), expected_audits(turns_df)
    )
    assert (
        formatted_df.filter("conv_id = 3")
        .selectExpr("max(length(formatted))")
        .first()[0]
        < 1100
    )
    with pytest.raises(PythonException, match="out of order"):
        audit_tagged(formatted_df.filter("part != 1")).collect()


def make_long_conversations(spark):
    """Build conversations with dense, sparse, duplicate and null turn numbers.

    Also includes a conversation with a null ID and one short conversation.
    """
    turn_numbers_by_conv_id = {
        1: range(50),
        2: [-(2**63), *(3**n for n in range(30)), 2**63 - 1],
        3: [7] * 12,
        4: [None] * 12,
        5: range(3),
        None: [*range(10), *range(10), None, None],
    }
    rows = [
        (conv_id, turn, ("user", "assistant")[n % 2], f"</turn> {n}" if n % 7 else None)
        for conv_id, turn_numbers in turn_numbers_by_conv_id.items()
        for n, turn in enumerate(turn_numbers)
    ]
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


@pytest.mark.parametrize(
    "source",
    [
        "<s>{% for m in messages %}{{ loop.index0 }}{{ '^' if loop.first else '' }}{% generation %}{{ m.text }}"
        "{% endgeneration %}{{ '$' if loop.last else ',' }}{% endfor %}</s>",
        "no loop",
    ],
    ids=["loop", "constant"],
)
def test_concatenated_sections_match_unsplit_output(spark, source):
    def render_and_concatenate(**limits):
        formatted_df = format_conversations(
            make_long_conversations(spark), ChatTemplate(source), **limits
        )
        full_texts = defaultdict(str)
        loss_texts = defaultdict(str)
        for row in sorted(
            formatted_df.collect(), key=lambda row: (row["first_turn"], row["part"])
        ):
            full_texts[row["conv_id"]] += row["formatted"]
            loss_texts[row["conv_id"]] += "".join(
                row["formatted"][start:end] for start, end in row["loss_spans"]
            )
        return full_texts, loss_texts

    assert (
        render_and_concatenate(part_chars=30, section_turns=5)
        == render_and_concatenate()
    )


def test_long_conversations_are_split_into_sections_and_reassembled_for_audit(spark):
    turns_df = make_long_conversations(spark)
    sections_df = format_conversations(turns_df, part_chars=100, section_turns=5)
    section_starts = sorted(
        {row["first_turn"] for row in sections_df.filter("conv_id = 1").collect()}
    )
    assert max(end - start for start, end in pairwise([*section_starts, 50])) <= 5
    assert sections_df.filter("NOT is_split").select(
        "conv_id"
    ).distinct().collect() == [(5,)]
    assert_same_rows(
        audit_tagged(sections_df).drop("formatted_chars"), expected_audits(turns_df)
    )
    with pytest.raises(PythonException, match="out of order"):
        audit_tagged(sections_df.filter(f"first_turn != {section_starts[1]}")).collect()
