"""PII pseudonymization with realistic surrogates that keep the text natural. No Python runs on the executors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.columns import KEY, with_document_key, unpack_rows
from swipewatch.llm.entities import find_mentions, with_pattern
from swipewatch.llm.names import GIVEN_NAMES
from swipewatch.llm.surrogates import assign_surrogates, match_format
from swipewatch.operators.lookup import Lookup
from swipewatch.sources.workspace import materialize


def replace_personal_data(
    documents: DataFrame, secret: str, given_names: Mapping[str, str] = GIVEN_NAMES
) -> DataFrame:
    """Replace names, email and IP addresses, phone, card, account and social security numbers, and credentials.

    Each entity maps to one unique surrogate across the corpus, regardless of punctuation or case, and no surrogate is
    a real value from the corpus. Surrogates preserve format, script and name gender, and have valid check digits. They
    are derived from ``secret``, which must not be exposed to consumers of the output; note that it appears in the
    query plan, and therefore in event logs. ``given_names`` maps known names to their gender.

    Returns every input row with its rewritten ``text``, ``n_replaced``, and the sorted entity ``kinds`` found in it.
    Texts without entities, including null and empty ones, are unchanged. Each row is rewritten from its own text, even
    if its id is duplicated or null. Other columns pass through unless their names collide with an output column.
    """
    keyed_docs = with_document_key(documents)
    entity_key = ["kind", "identity"]
    matches = materialize(find_mentions(keyed_docs, given_names).distinct())
    mentions = matches.filter(F.col("kind").isNotNull())
    most_common_role = F.mode("role", deterministic=True).alias("role")
    surrogates = assign_surrogates(
        mentions.groupBy(*entity_key).agg(most_common_role), secret
    )

    replacement = F.concat(
        "lead", match_format(F.col("surrogate"), F.col("kind"), F.col("value"))
    )
    replaced_mentions = (
        Lookup.measured(surrogates, entity_key)
        .attach(mentions, spread_by="_id")
        .withColumn("value", replacement)
    )
    edits = (
        replaced_mentions.drop("surrogate")
        .unionByName(matches.filter(F.col("kind").isNull()))
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "value"))).value.alias(
                "values"
            ),
            F.max("has_people").alias("has_people"),
            F.count("kind").alias("n_replaced"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
    )

    text = F.col("row.text")
    segments = with_pattern(F.col("has_people"), lambda pattern: F.split(text, pattern))
    rewritten = F.array_join(
        F.zip_with(
            segments, "values", lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )
    return unpack_rows(
        keyed_docs.select(*KEY, "row").join(edits, KEY, "left"),
        text=F.when(F.col("values").isNotNull(), rewritten).otherwise(text),
        n_replaced=F.coalesce("n_replaced", F.lit(0)),
        kinds=F.coalesce("kinds", F.array()),
    )
