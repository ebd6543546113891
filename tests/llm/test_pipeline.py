"""Tests the corpus pipeline end to end on sample data with injected documents, and each stage on edge cases."""

import hashlib
import random
import re

import pytest

import corpus_pipeline
from swipewatch.llm import jobs
from tests.llm import support
from tests.llm.support import read_sample_rows, table, with_clashing_columns

CLEAN, COPY, NEAR_ORIGINAL, NEAR_COPY, QUOTING, SHARING, DIGITS = range(10_000, 10_007)


def documents(spark, rows):
    records = [
        (doc_id, text, lang, "made up", text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    return table(
        spark,
        records,
        doc_id="int64",
        text="string",
        lang="string",
        source="string",
        n_chars="int64",
    )


def test_each_stage_removes_its_injected_document(
    spark, small_dir, tmp_path, tokenizer
):
    rng = random.Random(13)
    english = " ".join(
        text
        for text, lang in read_sample_rows(small_dir, "documents", "text", "lang")
        if lang == "en"
    )
    words = re.findall("[a-z]+", english)

    def generate_text(num_lines: int, words_per_line: int = 30) -> str:
        return "\n".join(
            " ".join(rng.choices(words, k=words_per_line)) for _ in range(num_lines)
        )

    clean_text, long_text, unique_text, ((benchmark_text,), *_) = (
        generate_text(4),
        generate_text(1, 3000),
        generate_text(2),
        read_sample_rows(small_dir, "benchmark", "text"),
    )
    injected = {
        CLEAN: clean_text,
        COPY: clean_text,
        NEAR_ORIGINAL: long_text,
        NEAR_COPY: f"{long_text} the",
        DIGITS: "12 34",
    }
    injected |= {
        QUOTING: f"{generate_text(3)} {benchmark_text}",
        SHARING: f"{unique_text}\n{clean_text}",
    }
    injected_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in injected.items()]
    )
    jobs.read_table(spark, small_dir, "documents").union(injected_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    jobs.read_table(spark, small_dir, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    tokens = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    remaining_ids = set(injected)
    for (name, _), removed_id in zip(
        corpus_pipeline.STAGES, (DIGITS, COPY, NEAR_COPY, QUOTING)
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        rows_by_id = {row.doc_id: row for row in stage_df.collect()}
        remaining_ids.remove(removed_id)
        assert rows_by_id.keys() & injected.keys() == remaining_ids
        assert stage_df.dtypes == injected_df.dtypes
    assert (
        rows_by_id[SHARING].text,
        rows_by_id[SHARING].n_chars,
        rows_by_id[CLEAN].text,
    ) == (unique_text, len(unique_text), clean_text)

    assert sorted(row.doc_id for row in tokens) == sorted(rows_by_id)
    for row in tokens:
        assert row.ids == tokenizer.encode_ordinary(rows_by_id[row.doc_id].text)
        assert (
            row.decoded_sha256
            == hashlib.sha256(rows_by_id[row.doc_id].text.encode()).hexdigest()
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, stage):
    text = "one line of words\nand a second line\nand a third"
    rows = [
        (1, text, "en"),
        (1, text, "en"),
        (None, text, None),
        (2, None, "en"),
        (4, "", None),
    ]
    input_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS score", "2 AS n_removed", "3 AS held_out"
    )
    result_df = stage(spark, input_df, small_dir)
    actual = result_df.collect()
    expected_counts = {
        "language_id": 3,
        "line_dedup": 4,
        "simhash_near_dedup": 2,
        "decontamination": 5,
        "bpe_encoding": 5,
    }
    assert len(actual) == expected_counts[name]
    if name != "bpe_encoding":
        assert result_df.dtypes == input_df.dtypes
        assert support.preserves_colliding_columns(actual)
        assert {row[-3:] for row in actual} == {(1, 2, 3)}
    assert stage(spark, documents(spark, []), small_dir).collect() == []
