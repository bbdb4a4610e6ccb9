from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tests.helpers import assert_rows, frame, collect_rows, get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tickloom.llm.chat import expand_assistant_turns, parse_turns, trainable_text
from tickloom.llm.queries import summarize_chat_examples

# All conversations in this file are synthetic.


def turns(rows):
    df = frame(rows, "conv_id long, turn long, role string, text string")
    return with_conflicting_columns(df.repartition(3))


def test_each_assistant_turn_yields_example_with_only_that_turn_trainable(spark):
    roles = ["user", "assistant", "user", "assistant", "user"]
    examples = expand_assistant_turns(
        turns((1, n, role, f"😀{n}") for n, role in enumerate(roles))
    )
    first = "### user: 😀0</turn>\n### assistant: 😀1</turn>\n"
    second = first + "### user: 😀2</turn>\n### assistant: 😀3</turn>\n"
    assert_rows(examples, [(1, 2, first, 35, 2, False), (1, 4, second, 80, 2, False)])
    assert "Python" not in get_executed_plan(examples)


def test_control_strings_in_texts_and_roles_round_trip(spark):
    rng = random.Random(12)
    fragments = [
        *"\\#\nh",
        "\\b",
        "\\h",
        "\\e",
        "\\c",
        "### ",
        "</turn>",
        "</tu",
        "rn>",
        ": ",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    pairs = [(rng.choice(fuzz_texts), text) for text in fuzz_texts]
    rows = [
        row
        for n, (r, t) in enumerate(pairs)
        for row in [(n, 0, r, t), (n, 1, "assistant", t)]
    ]
    examples = expand_assistant_turns(turns(rows)).orderBy("conv_id")
    parsed_rows = collect_rows(
        examples.select(parse_turns(F.col("text")), trainable_text(), "text")
    )
    assert len(parsed_rows) == len(pairs)
    for (role, text), (parsed, trainable, formatted) in zip(pairs, parsed_rows):
        assert parsed == [
            {"role": name or "", "text": text or ""} for name in (role, "assistant")
        ]
        assert trainable == (text or "")
        assert formatted.count("###") == formatted.count("</turn>") == 2


def test_splitting_long_conversation_across_tasks_preserves_examples(
    spark, no_broadcasts
):
    turns_df = turns((1, n, ["user", "assistant"][n % 2], str(n)) for n in range(81))
    examples = expand_assistant_turns(turns_df, keep_unanswered=True, turns_per_task=8)
    assert_rows(
        examples, collect_rows(expand_assistant_turns(turns_df, keep_unanswered=True))
    )
    assert examples.count() == 41


def test_digests_cover_unanswered_null_tied_and_duplicate_turns(spark):
    def make_expected_row(conv_id, n_turns, turns_text, loss_text):
        turns_sha256, loss_sha256 = (
            hashlib.sha256(x.encode()).hexdigest() for x in (turns_text, loss_text)
        )
        return conv_id, n_turns, turns_sha256, len(loss_text), loss_sha256

    replies = [(1, 5, "assistant", text) for text in ("b", "a", "b")]
    rows = [
        *replies,
        (1, None, None, "last"),
        (1, 2, "user", None),
        (None, 0, "user", "q"),
    ]
    transcript = "user\n\nassistant\na\nassistant\nb\nassistant\nb\n\nlast\n"
    summary = summarize_chat_examples(turns(rows)).drop("formatted_chars", "n_examples")
    assert_rows(
        summary,
        [
            make_expected_row(1, 5, transcript, "abb"),
            make_expected_row(None, 1, "user\nq\n", ""),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(expand_assistant_turns(turns([])), [])
