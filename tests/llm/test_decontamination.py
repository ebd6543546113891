"""Tests phrase search and contamination detection against a brute-force scan."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

from swipewatch.llm.decontamination import measure_contamination, drop_contaminated
from swipewatch.llm.phrase_index import PhraseIndex
from swipewatch.sources.workspace import shared_dir
from tests.llm import support
from tests.llm.support import (
    random_text,
    make_corpus,
    table,
    sort_for_comparison,
    with_clashing_columns,
)


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_report(documents, items) -> list[tuple]:
    report = []
    for doc_id, text in documents:
        doc_words, matched_positions, matched_ids = words(text), set(), set()
        for item_id, item_words in (
            (item_id, words(item_text)) for item_id, item_text in items
        ):
            size = min(13, len(item_words))
            ngrams = {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            } - {()}
            for start in (
                start
                for start in range(len(doc_words))
                if tuple(doc_words[start : start + size]) in ngrams
            ):
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
        report.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions)
                and 20 * len(matched_positions) >= len(doc_words),
            )
        )
    return report


def benchmark(spark, items):
    return table(spark, items, item_id="int64", text="string")


def edge_case_inputs() -> tuple[list, list]:
    rng = random.Random(3)
    long_text = random_text(rng, 30)
    single_ngram = random_text(rng, 13)
    null_id_text = random_text(rng, 14)
    items = [
        (2, long_text),
        (10, long_text),
        (10, single_ngram),
        (3, "Short, Étude"),
        (4, "la " * 14),
        (5, "solo"),
        (None, null_id_text),
    ]
    items += [(6, None), (7, "?!"), (8, "never seen anywhere"), (2, long_text)]
    texts = [
        None,
        "",
        long_text.upper().replace(" ", "_\n"),
        " ".join(long_text.split()[:12]),
        f"{random_text(rng, 247)} {single_ngram}",
        f"{single_ngram} {random_text(rng, 248)}",
        "short étude, SHORT Étude",
        "la " * 40,
        null_id_text,
        f"{random_text(rng, 30_000)} {long_text} solo—not solo",
        *[f"{long_text} {random_text(rng, 5)}" for _ in range(20)],
    ]
    return [
        *enumerate(texts),
        (2, "clean under a used id"),
        (8, null_id_text),
        (None, single_ngram),
        (None, "clean"),
    ], items


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_report_matches_brute_force_scan(session, request):
    spark, (documents, items) = request.getfixturevalue(session), edge_case_inputs()
    tables = map(
        with_clashing_columns, (make_corpus(spark, documents), benchmark(spark, items))
    )
    report = measure_contamination(*tables)
    assert sort_for_comparison(report.collect()) == sort_for_comparison(
        expected_report(documents, items)
    )
    assert not support.has_python_operator(report)
    assert not list(Path(shared_dir(spark)).glob("scratch-*"))


def test_only_contaminated_rows_are_dropped(spark):
    documents, items = edge_case_inputs()
    actual = drop_contaminated(
        with_clashing_columns(make_corpus(spark, documents)), benchmark(spark, items)
    ).collect()
    expected = [
        row
        for row, metrics in zip(documents, expected_report(documents, items))
        if not metrics[-1]
    ]
    assert sort_for_comparison(row[:2] for row in actual) == sort_for_comparison(
        expected
    )
    assert {4, 5} & {row.doc_id for row in actual} == {5}
    assert support.preserves_colliding_columns(actual)


def test_empty_tables_have_no_contamination(spark):
    assert (
        measure_contamination(
            make_corpus(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert measure_contamination(
        make_corpus(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, 2, 0, [], False)]


def find_earliest_match_end(
    doc_words: list[str], start: int, phrase: list[str], slack: int
) -> int | None:
    remaining = iter(list(enumerate(doc_words))[start : start + len(phrase) + slack])
    positions = [
        next((position for position, word in remaining if word == term), None)
        for term in phrase
    ]
    return positions[-1] if positions[0] == start else None


@pytest.mark.parametrize("slack, anchors", [(0, 1), (2, 3)])
def test_persisted_index_finds_exactly_the_matches_within_slack(
    spark, tmp_path, slack, anchors
):
    rng = random.Random(4)
    texts = [random_text(rng, 60, vocabulary_size=5).split() for _ in range(8)]
    phrases = {
        tuple(random_text(rng, length, vocabulary_size=6).split())
        for length in [0, 1, 2, 3, 4, 5] * 4
    }
    documents = make_corpus(spark, enumerate(map(" ".join, texts)))
    PhraseIndex.build(documents, str(tmp_path / "index"))
    queries = table(
        spark, [(phrase,) for phrase in [*phrases, None]], phrase=pa.list_(pa.string())
    )
    actual = PhraseIndex.open(documents, str(tmp_path / "index")).search(
        queries, slack, anchors
    )
    expected = [
        (doc_id, list(phrase), first, last)
        for doc_id, text in enumerate(texts)
        for phrase in phrases - {()}
        for first in range(len(text))
        if (last := find_earliest_match_end(text, first, phrase, slack)) is not None
    ]
    assert sort_for_comparison(
        actual.select("doc_id", "phrase", "first", "last").collect()
    ) == sort_for_comparison(expected)
