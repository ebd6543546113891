"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from swipewatch.llm import bpe, jobs
from tests.llm.support import (
    random_text,
    make_corpus,
    read_sample_rows,
    table,
    sort_for_comparison,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def edge_case_documents() -> list[tuple]:
    rng = random.Random(1)
    alphabet = "ab É世😀'st\n\t\r\x0b\x1c\x85\xa0\u2003\u200b\u03010٣²!.\x00"
    texts = [
        None,
        "",
        " ",
        "I'll say it's <|endoftext|> they've 1234567 times...  \n\n  OK\t ",
        "x" * 20_000,
        *["=" * 80 + " shared rule"] * 20,
        random_text(rng, 60_000),
        *("".join(rng.choices(alphabet, k=200)) for _ in range(40)),
    ]
    return [
        *enumerate(texts),
        (3, "another text under one id"),
        (3, "another text under one id"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("common_words", [0, 8, bpe.COMMON_WORDS])
def test_token_ids_match_tiktoken_for_any_common_word_limit(
    cramped, vocabulary, tokenizer, common_words
):
    actual = bpe.encode(
        with_clashing_columns(make_corpus(cramped, edge_case_documents())),
        vocabulary,
        common_words,
    )
    expected = [
        (doc_id, tokenizer.encode_ordinary(text or ""))
        for doc_id, text in edge_case_documents()
    ]
    assert sort_for_comparison(actual.collect()) == sort_for_comparison(expected)


def test_pretokenization_of_recent_unicode_characters_matches_tiktoken(
    spark, vocabulary, tokenizer
):
    recent = "\u0870\u9fff\ua7c0\U00010570\U00011f50\U00016ac0\U0001e4d0\U00031350"
    unassigned = "\u0378\U000e0080"
    texts = [
        f"{character}'s a{character}'ll 1{character}'d !{character}'t"
        for character in recent + unassigned
    ]
    actual = bpe.encode(make_corpus(spark, enumerate(texts)), vocabulary)
    assert dict(actual.collect()) == dict(
        enumerate(map(tokenizer.encode_ordinary, texts))
    )


def test_occurrences_are_shuffled_by_word_only_once(cramped, vocabulary, small_dir):
    encoded = bpe.encode(
        jobs.read_table(cramped, small_dir, "documents"), vocabulary, common_words=8
    )
    encoded.collect()
    assert re.search(
        r"ReusedExchange .*\nOutput .*position#", get_physical_plan(encoded)
    )


def test_decoder_returns_bytes_for_partial_characters_and_null_for_unknown_ids(
    spark, vocabulary, tokenizer
):
    ids = tokenizer.encode_ordinary("a 😀")
    cases = [ids, ids[:-1], [], None, [1, None], [-1], [vocabulary.size]]
    df = table(spark, list(enumerate(cases)), case="int64", ids=pa.list_(pa.int32()))
    actual = dict(
        df.select("case", bpe.make_decoder(spark, vocabulary)("ids")).collect()
    )
    assert actual == dict(
        enumerate(
            [
                "a 😀".encode(),
                tokenizer.decode_bytes(ids[:-1]),
                b"",
                None,
                None,
                None,
                None,
            ]
        )
    )


def test_round_trip_preserves_text(spark, vocabulary):
    actual = bpe.encode(
        make_corpus(spark, edge_case_documents()), vocabulary, round_trip=True
    ).select("doc_id", "decoded")
    expected = [
        (doc_id, (text or "").encode()) for doc_id, text in edge_case_documents()
    ]
    assert sort_for_comparison(actual.collect()) == sort_for_comparison(expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert jobs.with_token_digests(make_corpus(spark, []), vocabulary).collect() == []


def test_job_hashes_token_ids_and_decoded_text_for_every_document(
    spark, small_dir, tokenizer
):
    expected = []
    for doc_id, text in read_sample_rows(small_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode_ordinary(text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert sort_for_comparison(
        jobs.token_round_trip(spark, small_dir).collect()
    ) == sort_for_comparison(expected)
