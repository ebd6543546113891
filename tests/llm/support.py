"""Test helpers for building small corpora and inspecting query plans."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import get_physical_plan

# Extra input columns whose names collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = (
    *"row _id _version word position ids count fingerprint root first firsts window high kind values".split(),
    *"phrase shape bad prediction part salt query_id upper".split(),
    "a.b",
)


def table(spark, rows: list[tuple], **columns: pa.DataType | str) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows and column types."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).repartition(3)


def make_corpus(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, list(rows), doc_id="int64", text="string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add the ``COLLIDING_COLUMNS``, each with its own name as its value."""
    return rows.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS])


def preserves_colliding_columns(rows: list) -> bool:
    """Return whether the collected rows retain the ``COLLIDING_COLUMNS`` with their original values."""
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def sort_for_comparison(rows) -> list:
    """Return rows as sorted tuples for order-independent comparison, allowing nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(rng: random.Random, num_words: int, vocabulary_size: int = 5000) -> str:
    """Generate a string of space-separated synthetic words."""
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(num_words))


def has_python_operator(rows: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs Python on the executors."""
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(rows)))
