"""Format conversations as token ids with a loss mask.

A turn is ``<|im_start|>`` role ``<|im_sep|>`` text ``<|im_end|>``. Roles and texts are encoded separately and the
reserved ids are inserted between them, so no token spans a boundary and no content can produce a reserved id.
Content is also escaped, so the decoded text of a conversation is unambiguous too.
"""

import hashlib
import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import make_arrow_udf, offsets
from swipewatch.llm.bpe import make_decoder
from swipewatch.llm.vocabulary import Vocabulary, make_word_encoder
from swipewatch.operators.lookup import Lookup
from swipewatch.operators.ordering import with_row_number
from swipewatch.sources.workspace import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
# Assigned the first free ids of a vocabulary, in this order. The first token is reserved for document packing.
CONTROL_TOKENS = ("<|endoftext|>", START, SEPARATOR, END)

_MAX_TURN = 2**63 - 1
_CACHED_WORDS = 2**17
_PART_COLUMNS = ("conv_id", "part", "n_parts")
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGESTS = {"turns_sha256": "transcript", "loss_sha256": "learned"}
_ROWS_PER_BATCH = 4096


def escape(text: Column) -> Column:
    r"""Escape anything that could start a control token: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, etc."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    loss_roles: Collection[str] = ("assistant",),
    learn_end: bool = False,
    max_turns: int = 256,
) -> DataFrame:
    """Build ``input_ids`` and ``loss_mask`` per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The mask is true for the text of turns in ``loss_roles`` and, with ``learn_end``, also for their end token.
    A conversation longer than ``max_turns`` is split into ``n_parts`` rows, indexed by a zero-based ``part``.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text within
    a part, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped. Other columns
    are ignored.
    """
    valid_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN)).alias("turn"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    parts = (
        _with_parts(valid_turns, max_turns)
        .groupBy(*_PART_COLUMNS)
        .agg(sorted_turns.alias("turns"))
    )

    def make_segment(words: Column, in_loss: Column | bool = False) -> Column:
        return F.struct(words.alias("words"), F.lit(in_loss).alias("learned"))

    def build_segments(turn: Column) -> Column:
        in_loss = turn.role.isin(list(loss_roles))
        return F.array(
            make_segment(F.lit([START])),
            make_segment(vocabulary.words(escape(turn.role))),
            make_segment(F.lit([SEPARATOR])),
            make_segment(vocabulary.words(escape(turn.text)), in_loss),
            make_segment(F.lit([END]), in_loss & F.lit(learn_end)),
        )

    broadcast_ranks = turns.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    reserved = {token: [_reserved_id(vocabulary, token)] for token in CONTROL_TOKENS}

    def make_tokenizer() -> Callable[[pa.Array], pa.Array]:
        encode = make_word_encoder(broadcast_ranks.value)
        return partial(
            _build_ids_and_mask,
            lru_cache(_CACHED_WORDS)(lambda word: reserved.get(word) or encode(word)),
        )

    tokenize_udf = make_arrow_udf(
        make_tokenizer, "struct<input_ids: array<int>, loss_mask: array<boolean>>"
    )
    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for each use of its result.
    tokens = tokenize_udf.asNondeterministic()(
        F.flatten(F.transform("turns", build_segments))
    )
    return parts.withColumn("tokens", tokens).select(*_PART_COLUMNS, "tokens.*")


def decode_conversations(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each part into its ``formatted`` text, ``turns`` (``role``, ``text``) and ``learned`` text.

    ``learned`` is the text selected by the loss mask. Both it and ``turns`` are unescaped, so they match the input.
    """
    decode = make_decoder(
        formatted.sparkSession, vocabulary.with_reserved(CONTROL_TOKENS)
    )
    end_id = _reserved_id(vocabulary, END)
    loss_ids = F.filter(
        "input_ids", lambda token, index: F.col("loss_mask")[index] | (token == end_id)
    )
    decoded = formatted.withColumns(
        {"formatted": decode("input_ids").cast("string"), "masked": decode(loss_ids)}
    )

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, SEPARATOR, 1), F.lit(len(START) + 1))
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, SEPARATOR, -1)).alias("text"),
        )

    turns = F.transform(
        F.array_remove(F.split("formatted", re.escape(END)), ""), parse_turn
    )
    loss_text = F.array_join(
        F.transform(F.split(F.col("masked").cast("string"), re.escape(END)), unescape),
        "",
    )
    return decoded.select(
        *_PART_COLUMNS, "formatted", turns.alias("turns"), loss_text.alias("learned")
    )


def audit_conversations(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute per-conversation metrics from the token ids and loss mask, for reconciliation with the source data.

    ``turns_sha256`` hashes the role, line feed, text and line feed of every turn. ``loss_chars`` and ``loss_sha256``
    describe the text selected by the mask, and ``formatted_chars`` is the length including control tokens and escapes.

    Partial digests cannot be merged, so the texts of multi-part conversations (and only those) are shuffled.
    Each such conversation is streamed through a single task, one part at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parts = decode_conversations(formatted, vocabulary).withColumn(
        "transcript", F.array_join(lines, "")
    )
    metrics = [
        F.col("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    ]
    multipart_texts = [
        F.when(F.col("n_parts") > 1, F.col(name)).alias(name)
        for name in _DIGESTS.values()
    ]
    partitioned = parts.select(*metrics, *multipart_texts, "part").repartition(
        "conv_id"
    )
    return partitioned.sortWithinPartitions("conv_id", "part").mapInArrow(
        _merge_parts, parts.select(metrics).schema
    )


def _reserved_id(vocabulary: Vocabulary, token: str) -> int:
    return vocabulary.size + CONTROL_TOKENS.index(token)


def _with_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only conversations longer than ``max_turns`` need row numbers."""
    turn_counts = turns.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    counted = Lookup.measured(materialize(turn_counts), ["conv_id"]).attach(
        turns, spread_by="text"
    )
    oversized = materialize(
        counted.filter(F.col("count").isNotNull()).withColumn(
            "tie", F.xxhash64("role", "text")
        )
    )
    numbered = with_row_number(oversized, ["turn", "tie"], group=["conv_id"])
    part, last_part = (
        F.call_function("div", F.col(name) - 1, F.lit(max_turns))
        for name in ("position", "count")
    )
    unsplit = counted.filter(F.isnull("count")).select(
        *turns.columns, F.lit(0).alias("part"), F.lit(1).alias("n_parts")
    )
    return unsplit.union(numbered.select(*turns.columns, part, last_part + 1))


def _build_ids_and_mask(
    word_ids: Callable[[str], list[int]], parts: pa.ListArray
) -> pa.Array:
    """Build each part's token ids and loss mask. The mask is a cumulative sum of +1/-1 at loss segment boundaries."""
    segments = parts.flatten()
    words = segments.field("words").flatten().dictionary_encode()
    ids = pa.array(
        map(word_ids, words.dictionary.to_pylist()), pa.list_(pa.int32())
    ).take(words.indices)
    starts = ids.offsets.to_numpy()[offsets(segments.field("words").value_lengths())]
    loss_idx = np.flatnonzero(segments.field("learned"))
    increments, decrements = (
        np.bincount(starts[idx], minlength=starts[-1] + 1)
        for idx in (loss_idx, loss_idx + 1)
    )
    columns = {
        "input_ids": ids.values,
        "loss_mask": np.cumsum(increments - decrements)[:-1] > 0,
    }
    part_offsets = starts[offsets(parts.value_lengths())]
    list_arrays = [
        pa.ListArray.from_arrays(part_offsets, values) for values in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each conversation's consecutive parts into one row."""
    rows = (row for batch in batches for row in batch.to_pylist())
    conversations = (
        _summarize_conversation(parts)
        for _, parts in itertools.groupby(rows, lambda row: row["conv_id"])
    )
    return map(
        pa.RecordBatch.from_pylist, itertools.batched(conversations, _ROWS_PER_BATCH)
    )


def _summarize_conversation(parts: Iterator[dict]) -> dict:
    metrics, totals, digests = {}, Counter(), defaultdict(hashlib.sha256)
    for metrics in parts:
        del metrics["part"]
        totals.update({name: metrics[name] for name in _COUNT_COLUMNS})
        for name, source in _DIGESTS.items():
            if (text := metrics.pop(source)) is not None:
                digests[name].update(text.encode())
    return (
        metrics
        | totals
        | {name: digest.hexdigest() for name, digest in digests.items()}
    )
