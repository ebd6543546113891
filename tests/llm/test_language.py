"""Tests for language identification: held-out accuracy and edge-case behaviour."""

import zlib

import pytest
from pyspark.sql import functions as F

from swipewatch.llm import jobs, language
from tests.llm import support
from tests.llm.support import (
    make_corpus,
    read_sample_rows,
    table,
    with_clashing_columns,
)

ENGLISH = "the weather was fine and the children went to play in the garden behind the old house "
GERMAN = "das wetter war schön und die kinder gingen zum spielen in den garten hinter dem alten haus "


def make_labelled_table(spark, rows):
    return table(spark, rows, lang="string", text="string")


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )

    held_out = [row for row in predictions if row.held_out]
    accepted = [row for row in held_out if not row.rejected]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in accepted) >= 0.99 * len(
        accepted
    )
    assert len(accepted) >= 0.97 * len(held_out)


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, small_dir
):
    documents = jobs.read_table(spark, small_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    relabelled = documents.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    ).repartition(5)
    expected, actual = (
        jobs.with_languages(df).drop("lang") for df in (documents, relabelled)
    )
    assert sorted(expected.collect()) == sorted(actual.collect())


def test_dictionaries_are_bounded_and_ignore_invalid_rows(spark):
    rows = [
        ("de", GERMAN * 40),
        *[("en", ENGLISH * 900)] * 3,
        (None, GERMAN),
        ("xx", "123"),
        ("yy", None),
    ]
    dictionaries = language.learn_dictionaries(
        with_clashing_columns(make_labelled_table(spark, rows)), dictionary_bytes=3000
    )
    assert list(dictionaries) == ["en", "de"]
    assert all(1000 < len(content) <= 3000 for content in dictionaries.values())
    assert language.learn_dictionaries(make_labelled_table(spark, [])) == {}
    with pytest.raises(ValueError, match="more than"):
        language.learn_dictionaries(
            make_labelled_table(
                spark, [(str(n), "a") for n in range(language.MAX_LANGUAGES + 1)]
            )
        )


def test_handles_edge_case_texts_and_scores_long_text_without_truncation(spark):
    texts = [
        None,
        "",
        "12 + 3 = 15 …",
        GERMAN.upper(),
        ENGLISH * 300 + GERMAN * 3000,
        "世界",
    ]
    documents = with_clashing_columns(
        make_corpus(spark, [*enumerate(texts), (3, texts[3]), (None, ENGLISH)])
    )
    actual = language.identify_languages(
        documents, {"en": ENGLISH.encode(), "de": GERMAN.encode()}
    ).collect()
    expected = [
        (0, "und", True),
        (1, "und", True),
        (2, "und", True),
        (5, "en", True),
        (None, "en", False),
    ]
    expected += [(3, "de", False), (3, "de", False), (4, "de", False)]
    assert support.sort_for_comparison(
        (row.doc_id, row.lang_pred, row.rejected) for row in actual
    ) == support.sort_for_comparison(expected)
    assert all((row.score == 0) == row.rejected for row in actual)
    assert support.preserves_colliding_columns(actual)


@pytest.mark.parametrize(
    "languages, expected",
    [([], ("und", True)), (["en"], ("en", False)), (["us", "gb"], ("us", True))],
)
def test_handles_zero_one_and_tied_candidate_languages(spark, languages, expected):
    dictionaries = dict.fromkeys(languages, ENGLISH.encode())
    actual = language.identify_languages(
        make_corpus(spark, [(1, ENGLISH)]), dictionaries
    )
    assert actual.select("lang_pred", "rejected").collect() == [expected]
    assert (
        language.identify_languages(make_corpus(spark, []), dictionaries).collect()
        == []
    )
