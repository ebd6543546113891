"""Near-duplicate detection with 64-bit SimHash (Charikar, STOC 2002) and count filtering on an inverted index.

Two fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps each
(position, byte) to a posting list of fingerprints. A probe counts the lists it shares with every other fingerprint,
and the exact distance is computed only for pairs that reach that threshold.

With a single global index, each posting list would hold 1/256 of the corpus. The index is therefore sharded: a shard
holds the fingerprints that match on a subset of byte positions, and the subsets are chosen so that every qualifying
pair shares at least one shard. Identical fingerprints are deduplicated first, oversized shards are split into tiles,
and each tile returns a spanning forest of its edges instead of all matching pairs.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.batches import make_arrow_udf
from swipewatch.llm.columns import KEY, with_document_key, unpack_rows
from swipewatch.llm.components import connected_components
from swipewatch.operators.lookup import Lookup
from swipewatch.sources.workspace import materialize

HASH_SEED = 42
BLOCK_FINGERPRINTS = 1024

_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 2**16
_EDGES_TYPE = pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with ASCII letters lowercased. Each shingle of ``shingle_words`` words is
    joined with spaces and hashed with XXH64; a shorter text forms a single shingle. An output bit is set if it is set
    in more than half of the hashes, so a null text or one without words hashes to zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(data or b"", shingle_words) for data in texts.to_pylist()],
            pa.int64(),
        )

    return make_arrow_udf(lambda: hash_batch, "bigint")(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint`` as 16 hex digits, and the ``component_id`` of its group.

    Groups are the connected components formed by fingerprints within Hamming distance ``max_distance``. A group's id
    is its smallest ``doc_id``, or null if all its ids are null. Null and empty texts have fingerprint zero and are
    matched like any other. Grouping depends only on the text, even for rows sharing an id; other columns are ignored.
    """
    fingerprints, members = _cluster_fingerprints(
        with_document_key(documents), shingle_words, max_distance
    )
    labeled_members = members.join(
        materialize(_select_representatives(members)), "root"
    )
    components = labeled_members.select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 2 * _FINGERPRINT_BYTES, "0"))
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``group_near_duplicates`` group, preserving all columns."""
    keyed_docs = with_document_key(documents)
    _, members = _cluster_fingerprints(keyed_docs, shingle_words, max_distance)
    representatives = keyed_docs.select(*KEY, "row").join(
        _select_representatives(members).select("leader.*"), KEY, "left_semi"
    )
    ranked = representatives.withColumn(
        "repeat", F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    )
    return unpack_rows(ranked.filter(F.col("repeat") == 1))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_FINGERPRINTS
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the near-duplicate components of the distinct ``fingerprint`` values.

    Each shard is split into blocks of about ``block_size`` fingerprints. Each pair of blocks forms a tile, which bounds
    how much a task holds at once.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"bytes guarantee a match only up to a distance of {_FINGERPRINT_BYTES - 1} bits"
        )
    masks = F.array(
        *[
            F.lit(mask).cast("bigint")
            for mask in _shard_masks(_FINGERPRINT_BYTES - max_distance)
        ]
    )
    sharded = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("choice", "mask")
    ).select(
        "choice",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shard"),
        "fingerprint",
    )
    shard_key = ["choice", "shard"]
    block_counts = sharded.groupBy(*shard_key).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    oversized_shards = Lookup.measured(
        materialize(block_counts.filter(F.col("blocks") > 1)), shard_key
    )

    n_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.hash("fingerprint"), n_blocks)
    other_block = F.col("other")
    member = F.struct(
        (block >= other_block).alias("probes"),
        (block <= other_block).alias("listed"),
        "fingerprint",
    )
    tiles = (
        oversized_shards.attach(sharded, spread_by="fingerprint")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .groupBy(
            *shard_key, F.least(block, other_block), F.greatest(block, other_block)
        )
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .filter(F.size("members") > 1)
    )

    def compute_edges(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_tile_edges(members, max_distance) for members in batch.to_pylist()],
            _EDGES_TYPE,
        )

    return tiles.select(
        F.inline(
            make_arrow_udf(
                lambda: compute_edges, "array<struct<a: bigint, b: bigint>>"
            )("members")
        )
    )


def _cluster_fingerprints(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and the distinct ones with their ``first`` document and component ``root``."""
    fingerprints = materialize(
        keyed_docs.select(
            *KEY,
            "doc_id",
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY, "doc_id")).alias("first")
        )
    )
    roots = connected_components(find_spanning_edges(vertices, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return fingerprints, materialize(members)


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first").alias("leader"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        ),
        ">u8",
    )
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 8 * _FINGERPRINT_BYTES).sum(
            axis=0, dtype=np.int32
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _shard_masks(min_matches: int) -> list[int]:
    """Greedily select bit masks of ``min_matches - 1`` bytes so that any ``min_matches`` positions contain one."""
    candidates = [
        set(positions)
        for positions in itertools.combinations(
            range(_FINGERPRINT_BYTES), min_matches - 1
        )
    ]
    uncovered = [
        set(positions)
        for positions in itertools.combinations(range(_FINGERPRINT_BYTES), min_matches)
    ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(
                candidate <= positions for positions in uncovered
            ),
        )
        uncovered = [positions for positions in uncovered if not best <= positions]
        masks.append(
            int.from_bytes(
                bytes(
                    255 * (position in best) for position in range(_FINGERPRINT_BYTES)
                ),
                signed=True,
            )
        )
    return masks


def _tile_edges(members: list[dict], max_distance: int) -> list[tuple[int, int]]:
    """Use union-find to link each fingerprint in a tile to the smallest one in its connected component."""
    parents = {member["fingerprint"]: member["fingerprint"] for member in members}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for pair in _close_pairs(members, max_distance):
        low, high = sorted(map(find_root, pair))
        parents[high] = low
    return [(node, find_root(node)) for node in parents if parents[node] != node]


def _close_pairs(members: list[dict], max_distance: int) -> Iterator[tuple[int, int]]:
    """Yield pairs within ``max_distance``, matching each ``probes`` member against the earlier ``listed`` members."""
    index = defaultdict(list)
    for member in members:
        value = member["fingerprint"]
        posting_lists = [
            index[position, byte]
            for position, byte in enumerate(
                value.to_bytes(_FINGERPRINT_BYTES, signed=True)
            )
        ]
        if member["probes"]:
            for candidate, n_matches in Counter(
                itertools.chain.from_iterable(posting_lists)
            ).items():
                if (
                    n_matches >= _FINGERPRINT_BYTES - max_distance
                    and ((value ^ candidate) % 2**64).bit_count() <= max_distance
                ):
                    yield value, candidate
        if member["listed"]:
            for posting_list in posting_lists:
                posting_list.append(value)
