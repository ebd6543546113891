"""Detect training documents that overlap with a benchmark, whose scores would otherwise measure memorisation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.columns import KEY, with_document_key, let, unpack_rows
from swipewatch.llm.phrase_index import WORD, PhraseIndex, words
from swipewatch.operators.lookup import broadcast_if_small
from swipewatch.sources.files import scratch_folder
from swipewatch.sources.workspace import materialize, shared_dir


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for n-gram overlap detection.

    An n-gram is any ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A match
    may contain up to ``slack`` extra words. A document word is a hit if it lies within a match, and the document is
    contaminated if at least one in ``one_hit_in`` of its words is a hit.
    """

    window_words: int = 13
    slack: int = 0
    one_hit_in: int = 20


def find_benchmark_matches(
    index: PhraseIndex, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the ``PhraseIndex.search`` matches for every benchmark n-gram, once per ``item_id`` containing it."""

    def build_ngrams(item_words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(item_words) - config.window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.slice(item_words, start, config.window_words)
        )

    phrases = benchmark.select(
        "item_id", F.explode(let(words(F.col("text")), build_ngrams)).alias("phrase")
    )
    phrases = materialize(phrases.distinct())
    return index.search(phrases, config.slack).join(phrases, "phrase")


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids`` (ascending) and ``contaminated`` per row.

    Null and empty texts have no words, in both documents and benchmark items. Items that share an id count as one, and
    an item with a null id contributes hits but is not listed. Each document row is evaluated on its own text, even if
    its id is duplicated or null. An empty benchmark flags no documents. Other columns are ignored.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    word_counts = with_document_key(documents).select(
        *KEY, "doc_id", n_words.alias("n_words")
    )
    return word_counts.join(
        _compute_match_stats(documents, benchmark, config), KEY, "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, keeping all columns."""
    flagged_keys = materialize(
        _compute_match_stats(documents, benchmark, config)
        .filter("contaminated")
        .select(*KEY)
    )
    return unpack_rows(
        with_document_key(documents).join(
            broadcast_if_small(flagged_keys), KEY, "left_anti"
        )
    )


def _compute_match_stats(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Compute overlap statistics for documents with at least one match, using a temporary index."""
    spark = documents.sparkSession
    with scratch_folder(spark, shared_dir(spark)) as temp_dir:
        matches = find_benchmark_matches(
            PhraseIndex.build(documents, f"{temp_dir}/postings"), benchmark, config
        )
    spans = F.transform(
        F.collect_set(F.struct("first", "last")),
        lambda span: F.sequence(span.first, span.last),
    )
    stats = matches.groupBy(*KEY).agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(spans))).cast("bigint").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return stats.withColumn(
        "contaminated", config.one_hit_in * F.col("n_hit") >= F.col("n_words")
    ).drop("n_words")
