"""Jobs that apply an operator to a whole table in a data directory, as ``job(spark, data_dir) -> DataFrame``.

``documents``      ``doc_id``, ``text``, and ``lang`` where it is known
``benchmark``      ``item_id``, ``text``
``pages``          ``page_id``, ``url``, and ``html`` if there are labels
``labels``         ``doc_id``, ``quality``, ``toxic``; optional table
``conversations``  ``conv_id``, ``turn``, ``role``, ``text``
``embeddings``     ``vec_id``, ``embedding``
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm import (
    bpe,
    chat,
    decontamination,
    language,
    pii,
    simhash,
    vector_search,
)
from swipewatch.llm.line_dedup import remove_repeated_lines
from swipewatch.llm.page_labels import label_urls
from swipewatch.llm.passage_dedup import remove_repeated_passages
from swipewatch.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from swipewatch.llm.vocabulary import Vocabulary
from swipewatch.operators.balance import spread
from swipewatch.sources import files

__all__ = [
    "url_verdicts",
    "token_round_trip",
    "benchmark_overlap",
    "chat_training_data",
    "lines_deduplicated",
    "document_languages",
    "personal_data_replaced",
    "passages_deduplicated",
    "near_copy_groups",
    "nearest_embeddings",
]

log = logging.getLogger(__name__)

SURROGATE_SECRET = "spark.swipewatch.surrogateSecret"
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_PUBLIC_SECRET = "for trying the job only"
_FOLDS = 5
_MIN_TEXTS_PER_TASK = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning them across cores if the file is not splittable."""
    return spread(
        read_table(spark, data_dir, "documents"),
        "doc_id",
        reused=True,
        min_rows=_MIN_TEXTS_PER_TASK,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its host's path template.

    Templates are trained on the labels of the pages' documents, and on the rules for unlabelled pages.
    """
    pages = read_table(spark, data_dir, "pages")
    if not files.exists(spark, f"{data_dir}/labels.parquet"):
        log.warning(
            "%s has no labels, so templates learn from the rules alone", data_dir
        )
        return classify_urls(pages.select("page_id", "url"), rules).drop("url")
    urls = label_urls(
        pages,
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
    )
    return classify_urls(urls, rules, F.col("bad")).drop("url", "bad")


def with_token_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token count, the digests of its token ids and decoded bytes, and the ``ids``."""
    return bpe.encode(documents, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenizers or runs."""
    return with_token_digests(
        _read_texts(spark, data_dir), Vocabulary.load(rank_file)
    ).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams; a share of 1/20 or more marks it as contaminated."""
    report = decontamination.measure_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def chat_training_data(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Format every conversation as token ids, with a loss mask that selects the assistant's messages."""
    return chat.format_conversations(
        read_table(spark, data_dir, "conversations"), Vocabulary.load(rank_file)
    )


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line sequences that occurred earlier in the corpus from every document."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).drop("removed")


def with_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language, training on four of five folds and marking the fifth as ``held_out``."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _FOLDS
    split_docs = documents.withColumn("held_out", fold.eqNullSafe(0))
    return language.identify_languages(
        split_docs, language.learn_dictionaries(split_docs.filter(~F.col("held_out")))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language by compression, holding out one fifth for measuring accuracy."""
    predictions = with_languages(
        read_documents(spark, data_dir).select("doc_id", "text", "lang")
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def personal_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogates, keyed by ``spark.swipewatch.surrogateSecret``."""
    secret = spark.conf.get(SURROGATE_SECRET, None)
    if secret is None:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_SECRET,
        )
    return pii.replace_personal_data(
        _read_texts(spark, data_dir), secret or _PUBLIC_SECRET
    )


def passages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence sequences that occurred earlier in the corpus from every document."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by linking SimHashes of three-word shingles within Hamming distance 3."""
    return simhash.group_near_duplicates(_read_texts(spark, data_dir))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """For every embedding whose id is a multiple of 50, find the five others with the highest inner product."""
    vectors = vector_search.to_fixed_point(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )
