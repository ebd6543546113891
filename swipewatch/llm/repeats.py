"""Deduplication of windows of text units (lines or sentences), keeping the first occurrence.

Every window is hashed, and a single aggregation finds the first occurrence of each hash. Only first occurrences are
joined back to their documents, so any other window in a document is a duplicate. Partial aggregation reduces even a
window shared by a third of the corpus to one row per task before the shuffle, and no join has a hot key. The texts
are shuffled once, and only those with units to remove are split again.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.columns import KEY, with_document_key, let, unpack_rows

_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class UnitSpec:
    """Defines how a text is split into units and grouped into windows for comparison.

    ``split`` returns the units, and joining them with ``separator`` reconstructs the text. ``windows`` takes the
    trimmed units and returns an array of distinct ``window`` values.
    """

    name: str
    split: Callable[[Column], Column]
    separator: str
    windows: Callable[[Column], Column]


def window(first: Column, last: Column) -> Column:
    """Pack the zero-based, inclusive unit range ``first`` to ``last`` into one bigint, for cheap set operations."""
    return F.shiftleft(first.cast("bigint"), 32) + last


def deduplicate_units(
    documents: DataFrame, spec: UnitSpec, also: DataFrame | None = None
) -> DataFrame:
    """Remove the units covered by any window that occurred earlier, ordered by ``KEY`` and then position.

    Adds ``n_<spec.name>``, ``n_removed``, and ``removed``: the merged unit ranges as (``first``, ``last``).
    ``also`` lists additional windows to remove, as rows of ``KEY`` and ``window``.
    """
    keyed_docs = with_document_key(documents)
    window_hashes = let(
        trim_units(spec.split(F.col("text"))), lambda units: _hash_windows(units, spec)
    )
    first_occurrences = (
        keyed_docs.select(*KEY, F.inline(window_hashes))
        .groupBy("high", "low")
        .agg(F.min(F.struct(*KEY, "window")).alias("first"))
        .select("first.*")
        .groupBy(*KEY)
        .agg(F.collect_list("window").alias("firsts"))
    )
    joined = keyed_docs.select(*KEY, "row").join(first_occurrences, KEY, "left")
    n_windows, n_units = _unpack_span(F.bitwise_not(F.array_min("firsts")))
    extra_windows, is_unchanged = None, F.size("firsts") > n_windows
    if also is not None:
        joined = joined.join(
            also.groupBy(*KEY).agg(F.collect_list("window").alias("further")),
            KEY,
            "left",
        )
        extra_windows, is_unchanged = F.coalesce(
            "further", F.array()
        ), is_unchanged & F.isnull("further")
    unchanged = F.array(
        _build_result(F.col("row.text"), n_units, F.array().cast("array<int>"), spec)
    )
    deduplicated = F.transform(
        F.array(spec.split(F.col("row.text"))),
        lambda units: _remove_covered_units(units, spec, extra_windows),
    )
    result = joined.select(
        "row", F.inline(F.when(is_unchanged, unchanged).otherwise(deduplicated))
    )
    return unpack_rows(result, **{name: F.col(name) for name in result.columns[1:]})


def trim_units(units: Column) -> Column:
    """Trim leading and trailing whitespace from each unit for comparison."""
    return F.transform(units, lambda unit: F.btrim(unit, F.lit(_WHITE_SPACE)))


def _unpack_span(span: Column) -> tuple[Column, Column]:
    return F.shiftright(span, 32).cast("int"), span.bitwiseAND(2**32 - 1).cast("int")


def _hash_windows(units: Column, spec: UnitSpec) -> Column:
    """Compute a 128-bit hash for each window; 64-bit hashes would collide on a large corpus.

    An extra sentinel entry encodes the window and unit counts. It is negative, unlike any real window, and uses the
    document's ``KEY`` as its hash, so it is always joined back to that document.
    """

    def hash_span(span: Column) -> Column:
        first, last = _unpack_span(span)
        content = F.slice(units, first + 1, last - first + 1)
        return F.struct(
            span.alias("window"),
            F.xxhash64(content).alias("high"),
            F.xxhash64(F.lit(1), content).alias("low"),
        )

    def hash_with_sentinel(spans: Column) -> Column:
        packed_counts = F.bitwise_not(window(F.size(spans), F.size(units))).alias(
            "window"
        )
        sentinel_hash = [
            F.col(key).alias(field) for key, field in zip(KEY, ("high", "low"))
        ]
        return F.array_append(
            F.transform(spans, hash_span), F.struct(packed_counts, *sentinel_hash)
        )

    return let(spec.windows(units), hash_with_sentinel)


def _remove_covered_units(
    units: Column, spec: UnitSpec, extra_windows: Column | None
) -> Column:
    duplicate_windows = F.array_except(
        let(trim_units(units), spec.windows), F.coalesce("firsts", F.array())
    )
    if extra_windows is not None:
        duplicate_windows = F.concat(duplicate_windows, extra_windows)
    covered_positions = F.array_distinct(
        F.flatten(
            F.transform(duplicate_windows, lambda span: F.sequence(*_unpack_span(span)))
        )
    )

    def drop_positions(positions: Column) -> Column:
        retained_positions = F.array_except(
            F.transform(units, lambda _, position: position), positions
        )
        text = F.array_join(
            F.transform(retained_positions, lambda position: units[position]),
            spec.separator,
        )
        return _build_result(text, F.array_size(units), positions, spec)

    return let(F.coalesce(F.sort_array(covered_positions), F.array()), drop_positions)


def _build_result(
    text: Column, n_units: Column, removed_positions: Column, spec: UnitSpec
) -> Column:
    return F.struct(
        text.alias("text"),
        F.coalesce(n_units, F.lit(0)).alias(f"n_{spec.name}"),
        F.size(removed_positions).alias("n_removed"),
        _merge_into_ranges(removed_positions).alias("removed"),
    )


def _merge_into_ranges(positions: Column) -> Column:
    """Merge ascending positions into contiguous, inclusive ranges."""
    starts = F.array_except(
        positions, F.transform(positions, lambda position: position + 1)
    )
    ends = F.array_except(
        positions, F.transform(positions, lambda position: position - 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )
