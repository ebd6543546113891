"""A positional inverted index with exact phrase and proximity search. No Python runs on the executors.

The index is partitioned by document, as in a search engine: each task sorts its documents' postings by term and
writes them as one Parquet segment. Building the index needs no shuffle, and frequent terms do not become hot keys.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.columns import KEY, all_matches, with_document_key, lower_ascii
from swipewatch.operators.lookup import broadcast_if_small
from swipewatch.sources.workspace import materialize

# ASCII letters and digits, plus all non-ASCII characters.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_POSTINGS_SCHEMA = "term bigint, _id bigint, position int"
# Per-element overhead, in bytes, of storing a word in an array.
_WORD_OVERHEAD = 16


def words(text: Column) -> Column:
    """Tokenize a text into words, lowercasing ASCII letters only. Returns null for a null text."""
    return F.transform(all_matches(text, WORD), _normalize_word)


def _normalize_word(word: Column) -> Column:
    """Lowercase ASCII letters. Most words are already lowercase, and checking is much cheaper than translating."""
    return F.when(F.lower(word) == word, word).otherwise(lower_ascii(word))


@dataclass(frozen=True)
class PhraseIndex:
    """An index over ``documents``. Each row of ``postings`` holds a term hash, a document id and a position."""

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> "PhraseIndex":
        """Index every word in the ``text`` column and write the postings to a new directory at ``path``."""
        tokens = with_document_key(documents).select(
            "_id", F.posexplode(all_matches(F.col("text"), WORD))
        )
        postings = tokens.select(
            F.xxhash64(_normalize_word(F.col("col"))), "_id", "pos"
        ).toDF("term", "_id", "position")
        postings.sortWithinPartitions("term").write.parquet(path, compression="zstd")
        return cls.open(documents, path)

    @classmethod
    def open(cls, documents: DataFrame, path: str) -> "PhraseIndex":
        """Load an existing index built from ``documents`` or a superset of them."""
        return cls(
            documents,
            documents.sparkSession.read.schema(_POSTINGS_SCHEMA).parquet(path),
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, n_anchors: int = 2
    ) -> DataFrame:
        """Find all occurrences of each distinct ``phrase``, an array of ``words``. Null and empty phrases never match.

        A phrase matches at ``first`` if its first word is at that position and the rest follow in order, with at most
        ``slop`` intervening words in total; ``last`` is the earliest end position. The result also includes the
        ``phrase`` and the document's ``KEY``, ``doc_id`` and ``n_words``. Evaluating it does not rescan the postings.

        Only the posting lists of each phrase's ``n_anchors`` rarest terms are joined. They are shifted back by each
        term's offset in the phrase and intersected, then the candidate positions are verified against the actual words.
        """
        distinct_phrases = (
            phrases.select("phrase").filter(F.size("phrase") > 0).distinct()
        )
        phrases = materialize(
            distinct_phrases.withColumn("phrase_id", F.xxhash64("phrase"))
        )
        candidates = materialize(
            self._intersection(self._rarest_terms(phrases, n_anchors), slop)
        )

        candidate_ids = broadcast_if_small(
            materialize(candidates.select("_id").distinct())
        )
        candidate_docs = with_document_key(self.documents).join(
            candidate_ids, "_id", "left_semi"
        )
        excerpt_words = F.slice("words", F.col("first") + 1, F.col("length") + slop)
        excerpts = (
            candidate_docs.select(
                *KEY, "doc_id", all_matches(F.col("text"), WORD).alias("words")
            )
            .join(broadcast_if_small(candidates), "_id")
            .select(
                *KEY,
                "doc_id",
                F.size("words").alias("n_words"),
                "phrase_id",
                "first",
                excerpt_words.alias("nearby")
            )
        )
        phrase_bytes = F.octet_length(
            F.array_join("phrase", "")
        ) + _WORD_OVERHEAD * F.size("phrase")
        query_phrases = broadcast_if_small(
            phrases, phrases.agg(F.max(phrase_bytes)).first()[0] or 0
        )
        last = (
            F.col("first")
            + _phrase_match_length(
                F.col("phrase"), F.transform("nearby", _normalize_word)
            )
            - 1
        )
        match_results = excerpts.join(query_phrases, "phrase_id").withColumn(
            "last", last
        )
        return match_results.filter(F.col("last").isNotNull()).select(
            *KEY, "doc_id", "n_words", "phrase", "first", "last"
        )

    def _rarest_terms(self, phrases: DataFrame, n_anchors: int) -> DataFrame:
        """Return each phrase's least frequent terms, with their ``offset`` in the phrase and zero-based ``rank``."""
        terms = phrases.select(
            "phrase_id",
            F.size("phrase").alias("length"),
            F.posexplode(F.transform("phrase", lambda word: F.xxhash64(word))).alias(
                "offset", "term"
            ),
        )
        query_terms = broadcast_if_small(materialize(terms.select("term").distinct()))
        term_counts = materialize(
            self.postings.join(query_terms, "term", "left_semi").groupBy("term").count()
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        ranked = terms.join(term_counts, "term", "left").withColumn(
            "rank", F.row_number().over(frequency_window) - 1
        )
        anchor_terms = ranked.filter(F.col("rank") < n_anchors).withColumn(
            "anchors", F.least("length", F.lit(n_anchors))
        )
        return materialize(anchor_terms.drop("count"))

    def _intersection(self, anchor_terms: DataFrame, slop: int) -> DataFrame:
        """Intersect the anchor terms' posting lists to find candidate start positions for each phrase."""
        max_start = F.col("position") - F.col("offset")
        return (
            self.postings.join(broadcast_if_small(anchor_terms), "term")
            .withColumn("first", F.explode(F.sequence(max_start - slop, max_start)))
            .filter(F.col("first") >= 0)
            .groupBy("_id", "first", "phrase_id", "length", "anchors")
            .agg(F.bit_count(F.bit_or(F.expr("shiftleft(1L, rank)"))).alias("agreeing"))
            .filter(F.col("agreeing") == F.col("anchors"))
            .drop("agreeing", "anchors")
        )


def _phrase_match_length(phrase: Column, tokens: Column) -> Column:
    """Return the number of ``tokens`` consumed to match the phrase from the first token, or null if it fails."""

    def make_state(n_matched: Column, n_read: Column) -> Column:
        return F.struct(n_matched.alias("matched"), n_read.alias("read"))

    def update_state(state: Column, word: Column) -> Column:
        next_state = make_state(
            state.matched + (word == phrase[state.matched]).cast("int"), state.read + 1
        )
        return F.when(state.matched < F.size(phrase), next_state).otherwise(state)

    def finish(state: Column) -> Column:
        return F.when(
            (state.matched == F.size(phrase)) & (F.get(tokens, 0) == phrase[0]),
            state.read,
        )

    return F.aggregate(tokens, make_state(F.lit(0), F.lit(0)), update_state, finish)
