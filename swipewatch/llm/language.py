"""Compression-based language identification (Benedetto, Caglioti and Loreto, Phys. Rev. Lett. 2002).

Each language has a zstandard raw-content dictionary, which is simply a sample of its text. A text compresses best
against the dictionary of its own language. Prediction is one pass over the corpus, without a shuffle.
"""

import math
from collections.abc import Callable, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.batches import make_arrow_udf
from swipewatch.llm.columns import pack_rows, unpack_rows

UNDETERMINED = "und"
# Together with ``dictionary_bytes``, this bounds the size of the collected sample and the broadcast dictionaries.
MAX_LANGUAGES = 256

_PASSAGE_CHARS = 1024
# Oversample, because passages from duplicate documents count only once.
_OVERSAMPLE_FACTOR = 3
_HASH_RANGE = 2**52
# Compress long texts in chunks; otherwise matches within the text itself would soon outweigh any dictionary.
_CHUNK_BYTES = 8192
_LEVEL = 5
_MIN_MATCH = 4
_KEEP_LETTERS = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


def learn_dictionaries(
    labelled_docs: DataFrame, dictionary_bytes: int = 512 * 1024
) -> dict[str, bytes]:
    """Build a dictionary of at most ``dictionary_bytes`` per ``lang``, in descending order of ``text`` volume.

    Passages are sampled by hash from all of a language's texts, so the result does not depend on ids, row order or
    partitioning. Rows with a null ``lang`` or no letters are ignored; if no rows remain, the result is empty.
    """
    texts = labelled_docs.select(F.col("lang").cast("string"), "text")
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    n_passages = F.ceil(F.length("text") / _PASSAGE_CHARS).cast("int")
    counts = dict(texts.groupBy("lang").agg(F.sum(n_passages)).take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return {}

    sample_size = math.ceil(dictionary_bytes / _PASSAGE_CHARS)
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([_OVERSAMPLE_FACTOR * sample_size / n for n in counts.values()]),
    )
    sampled_passages = (
        texts.select(
            "lang",
            "text",
            F.xxhash64("text").alias("seed"),
            fractions[F.col("lang")].alias("share"),
        )
        .withColumn("number", F.explode(F.sequence(F.lit(0), n_passages - 1)))
        .withColumn(
            "draw",
            F.pmod(F.xxhash64("seed", "number"), F.lit(_HASH_RANGE)) / _HASH_RANGE,
        )
        .filter(F.col("draw") < F.col("share"))
        .select(
            "lang",
            "draw",
            F.substring("text", F.col("number") * _PASSAGE_CHARS + 1, _PASSAGE_CHARS),
        )
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
    )
    samples = {
        lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))
    }
    for lang, _, passage, _ in sorted(
        sampled_passages.filter(F.col("rank") <= sample_size).collect()
    ):
        samples[lang].append(_normalize_text(passage))
    return {
        lang: b" ".join(sample)[:dictionary_bytes] for lang, sample in samples.items()
    }


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, the language whose dictionary best compresses the whole ``text``, and a confidence score.

    ``score`` is the margin: the relative reduction in compressed size over the second-best language, from 0 to 1. A
    single language is compared with using no dictionary. ``rejected`` is true below ``min_margin``. Ties go to the
    language listed first, with score 0. If the text is null or has no letters, or there are no dictionaries, the row
    is ``und``, has score 0 and is rejected. Each row is classified on its text alone; other columns pass through
    unless they share a name with an output column.
    """
    broadcast_dicts = documents.sparkSession.sparkContext.broadcast(dict(dictionaries))
    predict_udf = make_arrow_udf(
        lambda: _make_predictor(broadcast_dicts.value),
        "struct<lang: string, score: double>",
    )
    predictions = pack_rows(documents, predict_udf("text").alias("prediction"))
    lang = F.col("prediction.lang")
    score = F.col("prediction.score")
    rejected = lang.isNull() | (score < min_margin)
    return unpack_rows(
        predictions,
        lang_pred=F.coalesce(lang, F.lit(UNDETERMINED)),
        score=score,
        rejected=rejected,
    )


def _normalize_text(text: str) -> bytes:
    """Reduce the text to lowercase words. ASCII digits, punctuation and whitespace carry little language signal."""
    return b" ".join(text.lower().encode().translate(_KEEP_LETTERS).split())


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=_CHUNK_BYTES, dict_size=len(content), min_match=_MIN_MATCH
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _make_predictor(
    dictionaries: Mapping[str, bytes],
) -> Callable[[pa.Array], pa.Array]:
    languages = list(dictionaries)
    contents = (
        [*dictionaries.values(), b""] if len(languages) == 1 else dictionaries.values()
    )
    compressors = [_make_compressor(content) for content in contents]

    def predict(text: str | None) -> tuple[str | None, float]:
        if not (languages and text and any(map(str.isalpha, text))):
            return None, 0.0
        data = _normalize_text(text)
        chunks = [
            data[start : start + _CHUNK_BYTES]
            for start in range(0, len(data), _CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        ]
        best_index = min(range(len(languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        return languages[best_index], max(0.0, 1 - best_size / min(sizes))

    return lambda texts: pa.array(
        [predict(text) for text in texts.to_pylist()], _PREDICTION_TYPE
    )
