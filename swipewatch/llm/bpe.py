"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

Texts are exploded into words (pre-tokens) with their positions. The words are shuffled, deduplicated and encoded,
their token ids are joined back to the occurrences, and each text is reassembled by position.

Word frequencies are too skewed to send every occurrence through that join, and one row per word takes many times
the space of the text, so the join is split in two. A size-limited table of common words is broadcast and joined
map-side, and each text is shuffled as packed indices into that table. All other words use the shuffle join. The
path a word takes affects only performance, not the result.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipewatch.llm.batches import make_arrow_udf, offsets
from swipewatch.llm.columns import KEY, with_document_key
from swipewatch.llm.vocabulary import Vocabulary, make_word_encoder
from swipewatch.policy import SEED
from swipewatch.sources.workspace import materialize

# These two limits cap the broadcast at 16 MiB of words, with at most one token id per byte.
COMMON_WORDS = 2**19
_COMMON_WORD_BYTES = 32
# Bytes of text to sample per requested common word.
_SAMPLED_BYTES_PER_WORD = 256
# Each lookup rebuilds the hash table of common words, so use large chunks to amortize the cost.
_LOOKUP_BYTES = 32 * 1024**2
# A word too long for the broadcast table may still be a hot key, so salt it across this many tasks.
_LONG_WORD_SALTS = 64
_ROUND_TRIP_SCHEMA = "struct<ids: array<int>, decoded: binary>"


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    common_words: int = COMMON_WORDS,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full ``text``, without special tokens.

    Null and empty texts produce no ids. Each row is encoded independently, even if its ``doc_id`` is duplicated or
    null. Other columns are ignored.

    ``round_trip`` adds a ``decoded`` column with the ids decoded back to bytes. Applying the ``make_decoder`` UDF
    afterwards gives the same result, but requires a second Python worker per task.
    """
    spark = documents.sparkSession
    words = vocabulary.words(F.coalesce("text", F.lit("")))
    id_type = np.min_scalar_type(vocabulary.size)
    keyed_df = with_document_key(documents)
    encode_udf = _make_id_packer(spark, vocabulary, id_type)

    common_df = _sample_common_words(keyed_df, words, common_words)
    lookup_table = common_df.withColumn("ids", encode_udf("word")).toArrow()
    words_bc, ids_bc = (
        spark.sparkContext.broadcast(column.combine_chunks())
        for column in lookup_table.columns
    )

    occurrences_df = keyed_df.select(
        *KEY, F.posexplode(words).alias("position", "word")
    )
    rare_df = _with_ids(
        occurrences_df.join(F.broadcast(common_df), "word", "left_anti"), encode_udf
    )
    # A document's rare words are spread across tasks, so map-side aggregation would only add overhead.
    rare_by_doc_df = (
        rare_df.repartition(*KEY)
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("position", "ids")).alias("rare"))
    )

    pack_udf = make_arrow_udf(
        lambda: partial(_pack_word_indices, words_bc.value), "binary", _LOOKUP_BYTES
    )
    packed_df = keyed_df.select(*KEY, "doc_id", pack_udf(words).alias("outline")).join(
        rare_by_doc_df, KEY, "left"
    )
    if not round_trip:
        assemble_udf = make_arrow_udf(
            lambda: partial(_assemble_token_ids, ids_bc.value, id_type), "array<int>"
        )
        return packed_df.select("doc_id", assemble_udf("outline", "rare").alias("ids"))
    tokens_bc = _broadcast_token_table(spark, vocabulary)
    round_trip_udf = make_arrow_udf(
        lambda: partial(_assemble_and_decode, tokens_bc.value, ids_bc.value, id_type),
        _ROUND_TRIP_SCHEMA,
    )
    return packed_df.select(
        "doc_id", round_trip_udf("outline", "rare").alias("both")
    ).select("doc_id", "both.*")


def make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Column | str], Column]:
    """Create a UDF that decodes an array of token ids to bytes.

    The UDF returns null if the array is null or contains a null or unknown id. The token table is broadcast and
    looked up within each task, so decoding needs no shuffle.
    """
    tokens_bc = _broadcast_token_table(spark, vocabulary)
    return make_arrow_udf(lambda: partial(_join_tokens, tokens_bc.value), "binary")


def _broadcast_token_table(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast an array of token bytes indexed by token id."""
    tokens_by_id = {token_id: token for token, token_id in vocabulary.ranks.items()}
    return spark.sparkContext.broadcast(
        pa.array(map(tokens_by_id.get, range(vocabulary.size)), pa.binary())
    )


def _make_id_packer(
    spark: SparkSession, vocabulary: Vocabulary, id_type: np.dtype
) -> Callable[[str], Column]:
    """Create a UDF that encodes a word and packs its token ids into bytes as ``id_type`` values."""
    ranks_bc = spark.sparkContext.broadcast(dict(vocabulary.ranks))

    def make_transform() -> Callable[[pa.Array], pa.Array]:
        encode_word = make_word_encoder(ranks_bc.value)

        def encode_batch(words: pa.Array) -> pa.Array:
            return pa.array(
                [
                    np.array(encode_word(word), id_type).tobytes()
                    for word in words.to_pylist()
                ],
                "binary",
            )

        return encode_batch

    return make_arrow_udf(make_transform, "binary")


def _with_ids(
    occurrences_df: DataFrame, encode_udf: Callable[[str], Column]
) -> DataFrame:
    """Encode each distinct word once and join its ``ids`` back to all its occurrences.

    Deduplication runs on full rows so that both sides of the join reuse the same shuffle exchange.
    """
    is_long = F.octet_length("word") > _COMMON_WORD_BYTES
    salt = F.when(is_long, F.pmod(F.hash("_id"), F.lit(_LONG_WORD_SALTS))).otherwise(0)
    salted_df = occurrences_df.withColumn("salt", salt).repartition("word", "salt")
    row_number = F.row_number().over(
        Window.partitionBy("word", "salt").orderBy(*KEY, "position")
    )
    distinct_df = salted_df.withColumn("number", row_number).filter(
        F.col("number") == 1
    )
    return salted_df.join(
        distinct_df.select("word", "salt", encode_udf("word").alias("ids")),
        ["word", "salt"],
    )


def _sample_common_words(df: DataFrame, words: Column, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent short words in a sample of the texts."""
    total_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sample_df = df.select("text").sample(
        fraction=min(1.0, max_words * _SAMPLED_BYTES_PER_WORD / total_bytes), seed=SEED
    )
    short_words_df = sample_df.select(F.explode(words).alias("word")).filter(
        F.octet_length("word") <= _COMMON_WORD_BYTES
    )
    return materialize(
        short_words_df.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
        .select("word")
    )


def _pack_word_indices(common: pa.Array, texts: pa.ListArray) -> pa.Array:
    """Build each text's ``outline``: its compressed word indices into ``common``, with 0 as the rare-word placeholder.

    The indices are byte-shuffled (all lowest bytes first, then the next, and so on) to improve compression.
    """
    index_bytes = (
        pc.index_in(texts.flatten(), value_set=common)
        .fill_null(0)
        .to_numpy()
        .view(np.uint8)
        .reshape(-1, 4)
    )
    text_offsets = offsets(texts.value_lengths())
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [
            compress(index_bytes[start:end].T.tobytes())
            for start, end in zip(text_offsets, text_offsets[1:])
        ],
        "binary",
    )


def _assemble_token_ids(
    common: pa.Array, id_type: np.dtype, outlines: pa.Array, rare: pa.ListArray
) -> pa.Array:
    """Merge the token ids of each text's common and rare words in position order."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(outline), np.uint8).reshape(4, -1)
        for outline in outlines.to_pylist()
    ]
    text_offsets = offsets([planes.shape[1] for planes in byte_planes])
    word_indices = np.hstack(byte_planes).T.flatten().view(np.int32)
    rare_words = rare.flatten()
    text_starts = np.repeat(text_offsets[:-1], rare.value_lengths().fill_null(0))
    word_indices[text_starts + rare_words.field("position").to_numpy()] = len(
        common
    ) + np.arange(len(rare_words))
    encoded_words = pa.concat_arrays([common, rare_words.field("ids")]).take(
        word_indices
    )
    packed_ids = pc.binary_join(
        pa.ListArray.from_arrays(text_offsets, encoded_words), b""
    ).to_pylist()
    token_counts = [len(id_bytes) // id_type.itemsize for id_bytes in packed_ids]
    return pa.ListArray.from_arrays(
        offsets(token_counts),
        np.frombuffer(b"".join(packed_ids), id_type).astype(np.int32),
    )


def _assemble_and_decode(
    table: pa.Array,
    common: pa.Array,
    id_type: np.dtype,
    outlines: pa.Array,
    rare: pa.ListArray,
) -> pa.Array:
    ids = _assemble_token_ids(common, id_type, outlines, rare)
    return pa.StructArray.from_arrays(
        [ids, _join_tokens(table, ids)], ["ids", "decoded"]
    )


def _join_tokens(table: pa.Array, texts: pa.ListArray) -> pa.Array:
    ids = texts.flatten().fill_null(-1).to_numpy()
    tokens = table.take(pa.array(ids, mask=(ids < 0) | (ids >= len(table))))
    text_offsets = pa.array(offsets(texts.value_lengths().fill_null(0)))
    return pc.binary_join(
        pa.ListArray.from_arrays(text_offsets, tokens, mask=texts.is_null()), b""
    )
