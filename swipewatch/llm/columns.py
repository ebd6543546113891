"""Column helpers shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["_id", "_version"]

_MAX_ID = 2**63 - 1


def pack_rows(rows: DataFrame, *derived: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct next to ``derived``, so they cannot collide with internal columns."""
    return rows.select(F.struct("*").alias("row"), *derived)


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``results``. A result replaces any input column of the same name."""
    inputs = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            inputs | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Apply ``pack_rows`` and add ``doc_id``, ``text`` and the ``KEY`` columns that identify and order documents.

    The key is never null. Rows with the same id and text count as one document. Rows with the same id but different
    text are distinct documents, ordered by text hash. Null ids sort last.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return pack_rows(
        documents,
        F.col("doc_id"),
        F.col("text"),
        sort_id.alias("_id"),
        F.xxhash64("text").alias("_version"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def all_matches(text: Column, pattern: str) -> Column:
    """Return an array of all matches of a Java regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)
