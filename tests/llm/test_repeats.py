"""Tests line and passage deduplication against a sequential reference implementation that tracks every span seen."""

import random

import pytest
from pyspark.sql import functions as F

from swipewatch.llm import passage_dedup
from swipewatch.llm.columns import all_matches
from swipewatch.llm.line_dedup import remove_repeated_lines
from swipewatch.llm.passage_dedup import SENTENCE, SpanRule, remove_repeated_passages
from tests.llm import support
from tests.llm.support import (
    random_text,
    make_corpus,
    sort_for_comparison,
    with_clashing_columns,
)

BLOCK = "".join(
    f"This is sentence number {number} of a block that several pages share.\n"
    for number in range(4)
)


def covered_positions(documents: list[list[str]], get_spans) -> list[set[int]]:
    """Return each document's positions covered by a previously seen span; ``get_spans`` lists (start, end) pairs."""
    seen, covered = set(), []
    for segments in documents:
        content = [segment.strip() for segment in segments]
        covered.append(set())
        for start, end in get_spans(content):
            if tuple(content[start:end]) in seen:
                covered[-1].update(range(start, end))
            seen.add(tuple(content[start:end]))
    return covered


def assert_removed(
    actual, documents: list[list[str]], covered: list[set[int]], separator: str
) -> None:
    assert any(covered)
    for row, segments, removed in zip(
        sorted(actual.collect()), documents, covered, strict=True
    ):
        assert row.text == separator.join(
            segment
            for position, segment in enumerate(segments)
            if position not in removed
        )
        assert (row[2], row.n_removed) == (len(segments), len(removed))
        assert [
            position
            for first, last in row.removed
            for position in range(first, last + 1)
        ] == sorted(removed)
        assert all(
            previous.last + 1 < current.first
            for previous, current in zip(row.removed, row.removed[1:])
        )


@pytest.mark.parametrize("size", [1, 3])
def test_removes_exactly_the_lines_in_duplicate_windows(cramped, size):
    rng = random.Random(5)
    lines = ["a", "b", " b\r", "c", "ab", "é", "", "\t", *map(str, range(4))]
    documents = [rng.choices(lines, k=rng.randrange(1, 25)) for _ in range(60)]
    documents.append([str(rng.randrange(60)) for _ in range(30_000)])

    def get_spans(content):
        non_blank = [position for position, line in enumerate(content) if line]
        return [
            (first, last + 1) for first, last in zip(non_blank, non_blank[size - 1 :])
        ]

    actual = remove_repeated_lines(
        make_corpus(cramped, enumerate(map("\n".join, documents))), size
    )
    assert_removed(actual, documents, covered_positions(documents, get_spans), "\n")


def test_removes_exactly_the_sentences_in_duplicate_spans_meeting_min_length(cramped):
    rng, rule = random.Random(6), SpanRule()
    terminators = [". ", "!\n", '?" ', "\n\n", "。", "... "]
    sentences = [
        random_text(rng, rng.choice([1, 1, 2, 6, 12, 30])) + rng.choice(terminators)
        for _ in range(300)
    ]

    def sample_excerpt():
        start = rng.randrange(len(sentences))
        return sentences[start : start + rng.randrange(1, 12)]

    def get_spans(content):
        pairs = (
            (start, end)
            for start in range(len(content))
            for end in range(start + 1, len(content) + 1)
        )
        return [
            (a, b)
            for a, b in pairs
            if sum(map(len, content[a:b])) >= rule.chars_needed(b - a)
        ]

    documents = [
        sample_excerpt() + sample_excerpt() + sample_excerpt() for _ in range(50)
    ] + [["No. "] * 30]
    actual = remove_repeated_passages(
        make_corpus(cramped, enumerate(map("".join, documents)))
    )
    assert_removed(actual, documents, covered_positions(documents, get_spans), "")


def test_character_class_fast_path_preserves_sentence_boundaries(spark):
    skip_prefix = SENTENCE.partition("*")[0]
    base_pattern = SENTENCE[SENTENCE.index(".*?") :]
    assert skip_prefix.startswith("(?s)[") and not set("^-") & set(skip_prefix)
    # Synthetic input: every BMP character in a sentence, plus random mixes of terminators and adjacent code points.
    rng = random.Random(10)
    alphabet = ' \n\t\r.!?…。！？"-/>@‥‧、〃aя字😀'
    texts = [f"a{chr(code)} b" for code in (*range(0xD800), *range(0xE000, 0x10010))]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3000)
    ] + ["a\t😀" * 50_000]
    optimized, reference = (
        all_matches(F.col("text"), pattern)
        for pattern in (SENTENCE, f"(?s){base_pattern}")
    )
    assert make_corpus(spark, enumerate(texts)).filter(optimized != reference).isEmpty()


def test_removes_duplicate_passage_from_long_text_and_keeps_short_phrases(spark):
    rng = random.Random(7)
    prefix, suffix = (
        "".join(f"{random_text(rng, 9)}. " for _ in range(8000)) for _ in range(2)
    )
    texts = [
        BLOCK,
        prefix + BLOCK + suffix,
        "Yes. No. Pi is 3.14 or so.",
        "Yes. No. Pi is 3.14 or so.",
    ]
    actual = sorted(
        remove_repeated_passages(make_corpus(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in actual] == [BLOCK, prefix + suffix, *texts[2:]]
    assert actual[2].n_sentences == 3


@pytest.mark.parametrize("inner", [1, 2, 3, 7])
def test_removes_short_sentences_when_enclosing_duplicate_exceeds_fifty_words(
    spark, inner
):
    rng = random.Random(8)
    short_sentences = "".join(f"Short {number}. " for number in range(inner))
    left = f"{random_text(rng, 60)}.".split()
    right = random_text(rng, 60).split()

    def make_text(marker: str, words_before: int, shared_words: int) -> str:
        words_after = shared_words - words_before - 2 * inner
        return f"{marker} {' '.join(left[-words_before:])} {short_sentences}{' '.join([*right[:words_after], marker])}."

    unchanged = [
        make_text("source", 60, 120),
        make_text("fifty", 20, 50),
        f"{random_text(rng, 40)}. {short_sentences}{random_text(rng, 40)}.",
    ]
    duplicates = [
        make_text("early", 1, 51),
        make_text("middle", 20, 51),
        make_text("late", 51 - 2 * inner, 51),
    ]
    actual = sorted(
        remove_repeated_passages(
            make_corpus(spark, enumerate(unchanged + duplicates))
        ).collect()
    )
    assert [row.text for row in actual] == unchanged + [
        text.replace(short_sentences, "") for text in duplicates
    ]
    assert [row.removed for row in actual] == [[]] * len(unchanged) + [
        [(1, inner)]
    ] * len(duplicates)


def test_deduplicates_short_sentences_within_document_consistently_across_duplicate_rows(
    cramped,
):
    rng = random.Random(9)
    passage = f"{random_text(rng, 30)}. Yes. No. {random_text(rng, 30)}"
    first = f"One {passage} two. "
    second = f"Three {passage} four."
    actual = remove_repeated_passages(
        make_corpus(cramped, [(1, first + second), (1, first + second), (None, first)])
    )
    expected_text = first + second.replace("Yes. No. ", "")
    assert sort_for_comparison(
        actual.select("doc_id", "text").collect()
    ) == sort_for_comparison([(1, expected_text), (1, expected_text), (None, "")])


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages])
def test_handles_nulls_duplicate_rows_and_extra_columns(spark, remove):
    rows = [
        (None, BLOCK),
        (7, BLOCK),
        (1, BLOCK),
        (1, BLOCK),
        (1, "other"),
        (2, None),
        (3, ""),
        (4, ""),
        (5, " \n"),
    ]
    result_df = remove(
        with_clashing_columns(
            make_corpus(spark, rows).selectExpr("*", "'stale' AS n_removed")
        )
    )
    actual = result_df.collect()
    expected = [(None, "", 4), (7, "", 4), *[(*row, 0) for row in rows[2:]]]
    assert sort_for_comparison(
        (row.doc_id, row.text, row.n_removed) for row in actual
    ) == sort_for_comparison(expected)
    assert support.preserves_colliding_columns(actual)
    assert not support.has_python_operator(result_df)
    assert remove(make_corpus(spark, [])).collect() == []


def test_splits_text_twice_and_again_only_when_sentences_are_removed(
    spark, monkeypatch
):
    split_count = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def split_and_count(text):
        split_count.add(1)
        return text.splitlines(keepends=True)

    # Spark evaluates Python UDFs before any condition, so detect an unnecessary final split by raising an error.
    def split_or_raise(text):
        return F.when(text == BLOCK, F.raise_error("split again")).otherwise(
            all_matches(text, SENTENCE)
        )

    splitters = iter([split_and_count, split_and_count, split_or_raise])
    monkeypatch.setattr(passage_dedup, "_sentences", lambda text: next(splitters)(text))
    actual = remove_repeated_passages(
        make_corpus(spark, enumerate([BLOCK, f"New.\n{BLOCK}"]))
    )
    assert [(row.text, row.n_sentences) for row in sorted(actual.collect())] == [
        (BLOCK, 4),
        ("New.\n", 5),
    ]
    assert split_count.value == 2 * 2


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="at least one line"):
        remove_repeated_lines(make_corpus(spark, []), 0)
    with pytest.raises(ValueError, match="longer run"):
        SpanRule(min_chars=200, enough_chars=100)
