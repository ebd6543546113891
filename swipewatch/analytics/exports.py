"""Parsing and validation of raw CSV exports.

Exports differ in column order, quoting and extra columns, and invalid lines must be reported by number. Spark's CSV
source provides neither per-file schemas nor line numbers, and fails on a line with too many fields. Exports are
therefore read as text lines: ``file_name``, ``line_no`` and ``line_text``, with the header in line 1. The cost of
parsing a line depends only on that line, and a large file is never collected into a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipewatch.functions import clock, validity
from swipewatch.functions.outcomes import class_counts
from swipewatch.operators.balance import spread
from swipewatch.operators.lookup import Lookup
from swipewatch.operators.ordering import with_window_aggregates
from swipewatch.session import run_concurrently
from swipewatch.sources.tables import COMPONENTS
from swipewatch.sources.workspace import materialize

# Export schema: maps each required header name to the double column it is parsed into.
EXPORT_SCHEMA = {
    "Time": "time_seconds",
    "Amount": "amount",
    "Class": "class",
    **{name.upper(): name for name in COMPONENTS},
}
ALL_COLUMNS = tuple(EXPORT_SCHEMA.values())
CHECKED_COLUMNS = ("time_seconds", "amount", "class")

FILE_PATTERN = "*.{csv,csv.gz}"

LOADED = "loaded"
MISSING_COLUMNS = "missing_columns"

# Matches a comma and the RFC 4180 field after it. A field with malformed quoting is captured verbatim.
_NEXT_FIELD = r',("(?:[^"]++|"")*+"(?![^,])|[^,]*+)'
# Spark's cast also accepts "NaN", "1d" or "0x1p3". Allowing only these characters restricts it to decimal notation.
_NUMBER_CHARACTERS = r"0-9eE+\-. "
# Upper bound on the size in bytes of one header's column positions and missing column names.
_LAYOUT_BYTES = 32 * len(EXPORT_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as numbered lines. Large files are read in parallel splits and never shuffled."""
    split_keys = ["file_name", "split_start"]
    raw_lines = materialize(
        spark.read.text(path, pathGlobFilter=FILE_PATTERN).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    split_stats = raw_lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offset = (last_line_no - F.col("last_serial")).alias("shift")
    offsets = Lookup.measured(
        materialize(split_stats.select(*split_keys, offset)), split_keys
    )
    if offsets.row_count == 0:
        raise FileNotFoundError(
            f"{path} holds no {FILE_PATTERN} file with any line in it"
        )
    with_offsets = offsets.attach(raw_lines, spread_by="serial")
    return with_offsets.select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def _header_names() -> Column:
    return F.lit(list(EXPORT_SCHEMA))


def _with_fields(lines: DataFrame, min_fields: Column) -> DataFrame:
    """Add ``fields`` with quotes preserved: at least the first ``min_fields`` fields, or all if it is negative."""
    text = F.col("line_text")
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(_NEXT_FIELD), 1
    )
    fields = F.when(text.contains('"'), quoted_fields).otherwise(
        F.split(text, ",", min_fields + 1)
    )
    # The explode blocks predicate pushdown, which would otherwise split the line again for every filter.
    return lines.withColumn("fields", F.explode(F.array(fields)))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)


@dataclass(frozen=True)
class Exports:
    """Export lines with per-file header metadata: the required columns' ``positions`` and any ``missing`` names."""

    lines: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Exports":
        """Parse each file's header and join it to the lines. Columns are matched by exact name, in any order."""
        required = _header_names()

        def read_headers() -> Lookup:
            headers = _with_fields(lines.filter(F.col("line_no") == 1), F.lit(-1))
            positions = F.transform(
                required, lambda name: (F.array_position("names", name) - 1).cast("int")
            )
            layouts = headers.withColumn(
                "names", F.transform("fields", _unquote)
            ).select(
                "file_name",
                positions.alias("positions"),
                F.array_except(required, "names").alias("missing"),
            )
            return Lookup.measured(materialize(layouts), ["file_name"], _LAYOUT_BYTES)

        layouts, balanced_lines = run_concurrently(
            lines.sparkSession,
            read_headers,
            lambda: spread(lines, "file_name", "line_no"),
        )
        lines_with_layout = layouts.attach(
            balanced_lines, spread_by="line_no"
        ).withColumns(
            {
                "missing": F.coalesce("missing", required),
                "is_data": (F.col("line_no") > 1) & (F.col("line_text") != ""),
            }
        )
        return cls(lines_with_layout)

    def accepted(self, checks: DataFrame) -> "Exports":
        """Return only the data lines of the files that ``file_checks`` accepted."""
        accepted_files = Lookup.measured(
            checks.filter("accepted").select("file_name"), ["file_name"]
        )
        return Exports(
            accepted_files.attach(
                self.lines.filter("is_data"), spread_by="line_no", how="inner"
            )
        )

    def with_values(self, columns: Sequence[str] = ALL_COLUMNS) -> DataFrame:
        """Parse the given export columns and add them to the lines, both individually and as a ``values`` array.

        Missing, non-numeric and non-finite fields become null.
        """

        def extract_numeric_text(position: Column) -> Column:
            text = _unquote(F.get("fields", position))
            return F.when(
                F.col("plain") | ~text.rlike(f"[^{_NUMBER_CHARACTERS}]"), text
            )

        has_only_numeric_chars = F.col("line_text").rlike(
            rf'\A[{_NUMBER_CHARACTERS},"]*+\z'
        )
        positions = F.expr(
            f"array({', '.join(f'positions[{ALL_COLUMNS.index(name)}]' for name in columns)})"
        )
        numbers = F.transform(positions, extract_numeric_text).try_cast("array<double>")
        finite_numbers = F.transform(
            numbers, lambda number: F.when(F.abs(number) < math.inf, number)
        )
        return (
            _with_fields(
                self.lines.withColumn("plain", has_only_numeric_chars),
                F.array_max("positions") + 1,
            )
            .select(*self.lines.columns, finite_numbers.alias("values"))
            .selectExpr(
                "*",
                *[f"values[{index}] AS {name}" for index, name in enumerate(columns)],
            )
        )


def file_checks(exports: Exports) -> DataFrame:
    """Return each file's violation counts, ``accepted`` flag, class counts, amount range and rejection ``reason``."""
    is_data = F.col("is_data")
    rules = validity.rules()
    checks = (
        exports.with_values(CHECKED_COLUMNS)
        .groupBy("file_name", "missing")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            *[
                F.count_if(is_data & ~is_valid).alias(name)
                for name, is_valid in rules.items()
            ],
            *class_counts(),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    reason = F.concat_ws(
        "; ",
        F.when(
            F.size("missing") > 0,
            F.concat(F.lit("header lacks "), F.array_join("missing", ", ")),
        ),
        *[
            F.when(F.col(name) > 0, F.format_string(f"{name} in %d lines", name))
            for name in rules
        ],
    )
    return checks.select(
        "file_name",
        "data_lines",
        F.size("missing").alias("missing_columns"),
        *rules,
        (reason == "").alias("accepted"),
        "fraud",
        "legit",
        "min_amount",
        "max_amount",
        F.nullif(reason, F.lit("")).alias("reason"),
    )


def file_null_counts(exports: Exports) -> DataFrame:
    """Count data lines and nulls per file for each required column present in its header."""
    is_data, index = F.col("is_data"), F.col("index")
    return (
        exports.with_values()
        .select(
            "file_name",
            is_data,
            "positions",
            F.posexplode_outer("values").alias("index", "x"),
        )
        .filter(F.col("positions")[index] >= 0)
        .groupBy("file_name", index)
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & F.isnull("x")).alias("null_count"),
        )
        .select(
            "file_name",
            _header_names()[index].alias("column_name"),
            "data_lines",
            "null_count",
        )
    )


def parse_and_validate_lines(
    exports: Exports, columns: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Return the parsed data lines with a ``status``: ``LOADED``, or the first validation failure."""
    status = F.coalesce(
        F.when(F.size("missing") > 0, MISSING_COLUMNS), validity.fault(), F.lit(LOADED)
    )
    # The explode blocks pushdown of filters on the status, which would otherwise parse the fields again.
    return (
        exports.with_values(columns)
        .filter("is_data")
        .withColumn("status", F.explode(F.array(status)))
    )


def processed(valid_lines: DataFrame) -> DataFrame:
    """Convert valid, fully parsed lines to processed transactions, adding hour and day."""
    typed = valid_lines.withColumns(
        {**clock.time_parts(), "class": F.col("class").cast("int")}
    )
    return typed.select(
        "file_name",
        "line_no",
        "time_seconds",
        "hour_of_day",
        "day",
        "amount",
        "class",
        *COMPONENTS,
    )


def with_line_ids(df: DataFrame) -> DataFrame:
    """Add ``id``, a global line number across all files in name order. Only the file list is sorted, not the rows."""
    line_counts = df.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    # A global sort orders the partitions, so these ids increase with the file name. Materializing keeps them stable.
    ordered_files = materialize(
        line_counts.orderBy("file_name").withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    cumulative_counts = with_window_aggregates(
        ordered_files, ["place"], {"end": F.col("lines")}
    )
    offsets = Lookup.measured(
        materialize(cumulative_counts.selectExpr("file_name", "`end` - lines AS id")),
        ["file_name"],
    )
    return offsets.attach(df, spread_by="line_no").withColumn(
        "id", F.col("id") + F.col("line_no")
    )
