"""Substring deduplication over sliding sentence windows, to remove quoted or copy-pasted passages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.columns import KEY, all_matches, with_document_key, let
from swipewatch.llm.repeats import UnitSpec, deduplicate_units, trim_units, window
from swipewatch.operators.lookup import Lookup
from swipewatch.sources.workspace import compact_store, materialize

# Java matches enumerated Latin-1 characters with a single table lookup, whereas each range or negation costs a call.
_LATIN_NO_STOP = "".join(
    rf"\x{code:02X}" for code in range(256) if chr(code) not in ".!?\n"
)
# Matches a sentence and its trailing whitespace. A sentence ends at a newline, a full-width terminator, or a
# terminator followed by optional closing punctuation and then whitespace. The leading character classes are only a
# fast path to the first terminator.
SENTENCE = (
    rf"(?s)[{_LATIN_NO_STOP}]*[^.!?…。！？\n]*"
    r".*?(?:[.!?…][^\p{L}\p{N}\s]{0,8}+\s++|[。！？\n]\s*+|.\z)"
)
_WORD = r"\S+"


@dataclass(frozen=True)
class SpanRule:
    """Thresholds at which a span of consecutive sentences is too long to be duplicated by chance.

    A span of at least ``sentences`` sentences qualifies at ``min_chars`` characters, and a shorter span at
    ``enough_chars``. A span of ``enough_sentences`` sentences always qualifies. Any other span qualifies if it is part
    of a duplicate passage of at least ``passage_words`` words, which may start and end inside the adjacent sentences.
    """

    sentences: int = 3
    min_chars: int = 120
    enough_chars: int = 160
    enough_sentences: int = 8
    passage_words: int = 51

    def __post_init__(self) -> None:
        if not (
            1 <= self.sentences <= self.enough_sentences
            and self.min_chars <= self.enough_chars
        ):
            raise ValueError(
                "a longer run must never need more characters than a shorter one"
            )

    def chars_needed(self, n_sentences: int) -> int:
        """Return the minimum character count for a span of ``n_sentences`` to qualify on its own."""
        if n_sentences >= self.enough_sentences:
            return 0
        return self.min_chars if n_sentences >= self.sentences else self.enough_chars


def remove_repeated_passages(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence in a span that qualifies under ``rule`` and occurred earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Sentences are trimmed before comparison.
    Only the shortest qualifying spans that start or end at each sentence are hashed; together they cover all longer
    spans. Spans too short to qualify on their own are compared along with their surrounding words. Only whole
    sentences are removed, so duplicate text inside an otherwise different sentence is retained.

    Returns every input row with its deduplicated ``text``, ``n_sentences``, ``n_removed``, and the ``removed`` ranges
    of zero-based sentence indices. Null and empty texts are unchanged and have no sentences; a fully duplicated text
    becomes empty. Rows with the same id and text get the same result, and null ids sort last. Other columns pass
    through unless their names collide with an output column.
    """

    def build_spans(lengths: Column) -> Column:
        forward = F.transform(
            lengths,
            lambda _, first: window(first, _find_span_end(lengths, first, 1, rule)),
        )
        backward = F.transform(
            lengths,
            lambda _, last: window(_find_span_end(lengths, last, -1, rule), last),
        )
        return F.array_compact(F.array_union(forward, backward))

    def build_windows(sentences: Column) -> Column:
        return let(F.transform(sentences, F.length), build_spans)

    with compact_store(documents.sparkSession) as store:
        sentence_stats = store(_compute_sentence_stats(documents, rule))
        passage_spans = materialize(
            _find_runs_in_duplicate_passages(
                _find_duplicate_short_runs(sentence_stats, rule), rule
            )
        )
    return deduplicate_units(
        documents,
        UnitSpec("sentences", _sentences, "", build_windows),
        also=passage_spans,
    )


def _sentences(text: Column) -> Column:
    return all_matches(text, SENTENCE)


def _find_span_end(lengths: Column, start: Column, step: int, rule: SpanRule) -> Column:
    """Return the end index of the shortest qualifying span from ``start`` in direction ``step``, or null if none."""
    candidate_ends, n_chars = [], F.lit(0)
    for n_sentences in range(1, rule.enough_sentences + 1):
        end = start + step * (n_sentences - 1)
        n_chars = n_chars + F.get(lengths, end)
        candidate_ends.append(F.when(n_chars >= rule.chars_needed(n_sentences), end))
    return F.coalesce(*candidate_ends)


def _word_count_upper_bound(sentence: Column) -> Column:
    """Return an upper bound on a trimmed sentence's word count. This is much cheaper than an exact count."""
    without_whitespace = sentence
    for char in " \t\x0b\x0c\r":
        without_whitespace = F.replace(without_whitespace, F.lit(char))
    return F.octet_length(sentence) - F.octet_length(without_whitespace) + 1


def _compute_sentence_stats(documents: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each document's ``KEY`` with three per-sentence arrays.

    ``content`` holds the trimmed sentences, ``words`` their word count upper bounds, and ``counts`` the number of
    short spans starting at each sentence.
    """

    def count_short_spans(lengths: Column) -> Column:
        return F.transform(
            lengths,
            lambda _, i: F.coalesce(
                _find_span_end(lengths, i, 1, rule), F.size(lengths)
            )
            - i,
        )

    def build_stats(sentences: Column) -> Column:
        span_counts = let(F.transform(sentences, F.length), count_short_spans)
        max_words = F.transform(sentences, _word_count_upper_bound)
        return F.struct(
            sentences.alias("content"),
            span_counts.alias("counts"),
            max_words.alias("words"),
        )

    return with_document_key(documents).select(
        *KEY,
        F.inline(
            F.transform(F.array(trim_units(_sentences(F.col("text")))), build_stats)
        ),
    )


def _find_short_runs(sentence_stats: DataFrame, rule: SpanRule) -> DataFrame:
    """Find spans that are too short to qualify alone but may reach passage length with their adjacent sentences.

    Candidates are exploded into rows because Spark compiles row expressions into a single loop, whereas higher-order
    array functions are interpreted.
    """
    first = F.col("first")
    n_sentences = F.col("count")
    offsets = range(-1, rule.enough_sentences)
    max_words = sum(
        F.coalesce(
            F.when(n_sentences >= offset, F.get("words", first + offset)), F.lit(0)
        )
        for offset in offsets
    )
    return (
        sentence_stats.select(
            *KEY, "content", "words", F.posexplode("counts").alias("first", "longest")
        )
        .filter(F.col("longest") > 0)
        .withColumn("count", F.explode(F.sequence(F.lit(1), "longest")))
        .filter(max_words >= rule.passage_words)
        .select(
            *KEY,
            window(first, first + n_sentences - 1).alias("window"),
            F.slice("content", first + 1, n_sentences).alias("run"),
            F.coalesce(F.get("content", first - 1), F.lit("")).alias("before"),
            F.coalesce(F.get("content", first + n_sentences), F.lit("")).alias("after"),
        )
    )


def _find_duplicate_short_runs(sentence_stats: DataFrame, rule: SpanRule) -> DataFrame:
    """Return all occurrences of duplicated short spans. Only hashes are shuffled to detect the duplicates."""
    spans = _find_short_runs(sentence_stats, rule).withColumn(
        "run_hash", F.xxhash64("run")
    )
    duplicate_hashes = materialize(
        spans.groupBy("run_hash").count().filter(F.col("count") > 1).select("run_hash")
    )
    return Lookup.measured(duplicate_hashes, ["run_hash"]).attach(
        spans, spread_by="_id", how="inner"
    )


def _find_runs_in_duplicate_passages(spans: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the ``KEY`` and ``window`` of short spans that occurred earlier with enough matching context words.

    To avoid pairwise comparisons, a span is hashed once for each way of extending it to passage length with left and
    right context. It is a duplicate unless it is the first occurrence of all those passages. An extra sentinel hash,
    unique to the occurrence, keeps it in the aggregation even if all of its passages occurred earlier.
    """
    context_size = F.greatest(rule.passage_words - F.col("n_words"), F.lit(0))
    min_before = F.greatest(context_size - F.size("after"), F.lit(0))
    max_before = F.least(context_size, F.size("before"))
    context_splits = F.when(
        (min_before <= max_before) & (F.col("n_words") > 0),
        F.sequence(min_before, max_before),
    )
    n_before = F.col("from_before")
    passage_cols = (
        F.slice("before", F.size("before") - n_before + 1, n_before),
        n_before,
        F.col("run"),
        context_size - n_before,
        F.slice("after", 1, context_size - n_before),
        F.when(n_before.isNull(), F.struct(*KEY, "window")),
    )
    return (
        spans.withColumns(
            {side: all_matches(F.col(side), _WORD) for side in ("before", "after")}
        )
        .withColumn("n_words", F.regexp_count(F.array_join("run", " "), F.lit(_WORD)))
        .withColumn("n_hashes", F.size(context_splits) + 1)
        .withColumn(
            "from_before",
            F.explode(F.array_append(context_splits, F.lit(None).cast("int"))),
        )
        .select(
            F.xxhash64(*passage_cols).alias("high"),
            F.xxhash64(F.lit(1), *passage_cols).alias("low"),
            *KEY,
            "window",
            "n_hashes",
        )
        .groupBy("high", "low")
        .agg(F.min(F.struct(*KEY, "window", "n_hashes")).alias("first"))
        .groupBy("first")
        .count()
        .filter(F.col("count") < F.col("first.n_hashes"))
        .select("first.*")
        .drop("n_hashes")
    )
