"""Corpus preprocessing pipeline: language filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
their input columns. The first stage drops null and empty texts, but every stage accepts them, along with duplicate
rows, null ids and empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm import jobs
from swipewatch.llm.columns import pack_rows, unpack_rows
from swipewatch.llm.decontamination import drop_contaminated
from swipewatch.llm.line_dedup import remove_repeated_lines
from swipewatch.llm.simhash import drop_near_duplicates
from swipewatch.llm.vocabulary import Vocabulary
from swipewatch.sources.workspace import shared_dir


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose compression-based language identification is ambiguous.

    Languages are learned from the input's ``lang`` labels, so all documents are dropped if none is labeled.
    """
    classified = jobs.with_languages(
        pack_rows(docs, F.col("doc_id"), F.col("text"), F.col("lang"))
    )
    return unpack_rows(classified.filter(~F.col("rejected")))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents left with only whitespace as a result.

    ``n_chars`` is recomputed for modified texts.
    """
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    cleaned = remove_repeated_lines(
        docs.select(metadata.alias("row"), "doc_id", "text")
    )
    is_modified = F.col("n_removed") > 0
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = F.when(is_modified, length).otherwise(
            F.col("row.n_chars")
        )
    return unpack_rows(
        cleaned.filter(~is_modified | F.col("text").rlike(r"\S")), **updated_columns
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words belong to passages matching the ``benchmark`` table."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and add a digest of the decoded text to verify the round trip."""
    return jobs.with_token_digests(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed to Parquet, so losing an executor only triggers recomputation within one stage. Outputs
    are written to new directories under ``output_dir``, which defaults to a path in the session's shared storage.
    """
    output_root = output_dir or f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs
