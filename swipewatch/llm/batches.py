"""Helpers for processing Arrow batches in size-limited chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CHUNK_BYTES = 2 * 1024**2


def make_arrow_udf(
    make_transform: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    max_chunk_bytes: int = MAX_CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``make_transform`` once per task to build its transform.

    The transform maps Arrow arrays to an Arrow array. Each call receives at most ``max_chunk_bytes`` of input, or a
    single oversized row, so its memory usage does not depend on the session's batch size.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for chunk in _pieces(
                batch if isinstance(batch, tuple) else (batch,), max_chunk_bytes
            ):
                yield transform(*chunk)
        # The Python worker is reused across tasks and would otherwise retain freed memory that later stages need.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def offsets(lengths) -> np.ndarray:
    """Convert list lengths to Arrow offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _pieces(
    columns: tuple[pa.Array, ...], max_bytes: int
) -> Iterator[tuple[pa.Array, ...]]:
    midpoint = len(columns[0]) // 2
    if midpoint == 0 or sum(column.nbytes for column in columns) <= max_bytes:
        yield columns
    else:
        yield from _pieces(tuple(column[:midpoint] for column in columns), max_bytes)
        yield from _pieces(tuple(column[midpoint:] for column in columns), max_bytes)
