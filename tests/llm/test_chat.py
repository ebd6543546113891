"""Tests for chat formatting: exact token ids, loss masks and round-trip decoding. All turns are synthetic."""

import hashlib
import itertools
import random

import pytest

from swipewatch.llm import chat, jobs
from tests.llm.support import (
    read_sample_rows,
    table,
    sort_for_comparison,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def conversations(spark, rows):
    return table(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def expected_audit(rows) -> list[tuple]:
    """Compute each conversation's audit metrics, except ``formatted_chars``, directly from its turns."""
    normalized = [
        (conv, turn is None, turn, role or "", text or "")
        for conv, turn, role, text in rows
        if conv is not None
    ]
    metrics = []
    for conv_id, group in itertools.groupby(sorted(normalized), lambda row: row[0]):
        turns = [row[3:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, assistant_hash = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (transcript, assistant_text)
        )
        metrics.append(
            (conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash)
        )
    return metrics


def edge_case_turns() -> list[tuple]:
    rng = random.Random(2)
    fragments = [
        *chat.CONTROL_TOKENS,
        "<",
        "|",
        "\\",
        ">",
        "\n",
        " ",
        "é",
        "😀",
        "im_end",
        "ok",
        "$1",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "<|im_sep|>tool\n"]),
            "".join(rng.choices(fragments, k=8)),
        )
        for conv_id, length in enumerate([1, 2, 4, 5, 120, 3])
        for turn in range(0, 10 * length, 10)
    ]
    return rows + [
        (10, 0, "assistant", "ends in <"),
        (10, 1, "assistant", "\\|im_end|> goes on"),
        (11, None, "assistant", "unnumbered"),
        (11, 5, None, None),
        (11, 5, "assistant", ""),
        (12, 0, "assistant", "twice"),
        (12, 0, "assistant", "twice"),
        (13, 0, "assistant", "very long " * 30_000),
        (None, 0, "user", "of no conversation"),
    ]


@pytest.mark.parametrize("learn_end", [False, True])
def test_encodes_segments_separately_and_limits_loss_mask_to_assistant_text(
    spark, vocabulary, tokenizer, learn_end
):
    rows = [
        (1, 1, "assistant", " there"),
        (1, 0, "user", "Hello"),
        (1, 2, "assistant", ""),
    ]
    (actual,) = chat.format_conversations(
        conversations(spark, rows), vocabulary, learn_end=learn_end
    ).collect()
    start_id, separator_id, end_id = range(vocabulary.size + 1, vocabulary.size + 4)
    ids, mask = [], []
    for _, _, role, text in sorted(rows):
        header = [start_id, *tokenizer.encode_ordinary(role), separator_id]
        content = tokenizer.encode_ordinary(text)
        ids += [*header, *content, end_id]
        mask += (
            [False] * len(header)
            + [role == "assistant"] * len(content)
            + [role == "assistant" and learn_end]
        )
    assert tuple(actual) == (1, 0, 1, ids, mask)


def test_round_trips_edge_case_turns_and_splits_long_conversations(cramped, vocabulary):
    rows = edge_case_turns()
    formatted = chat.format_conversations(
        with_clashing_columns(conversations(cramped, rows)), vocabulary, max_turns=4
    )
    audited = chat.audit_conversations(formatted, vocabulary).collect()
    assert sort_for_comparison(row[:5] for row in audited) == sort_for_comparison(
        expected_audit(rows)
    )

    parts = chat.decode_conversations(formatted, vocabulary).collect()
    assert sorted((part.part, part.n_parts) for part in parts if part.conv_id == 4) == [
        (n, 30) for n in range(30)
    ]
    assert sum(row.formatted_chars for row in audited) == sum(
        len(part.formatted) for part in parts
    )
    for part in parts:
        assert len(part.turns) <= 4
        assert part.formatted.count("<|") == 3 * len(part.turns)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        chat.audit_conversations(
            chat.format_conversations(conversations(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_job_formats_every_sample_conversation(spark, small_dir, vocabulary):
    actual = chat.audit_conversations(
        jobs.chat_training_data(spark, small_dir), vocabulary
    ).drop("formatted_chars")
    rows = read_sample_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert get_physical_plan(actual).count(") ArrowEvalPython") <= 3
    assert sort_for_comparison(actual.collect()) == sort_for_comparison(
        expected_audit(rows)
    )
