"""Propagate document labels to the web pages that contain those documents. No Python code runs on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.lookup import Lookup, broadcast_if_small
from swipewatch.sources.workspace import materialize

_ARTICLE_BODY = r"(?is)<article\b[^>]*+>\s*+(?:<h1\b.*?</h1>)?+(.*?)</article>"
_TAG = r"<[^<>]*+>"
# The ampersand comes last, so that nothing is unescaped twice.
_ESCAPES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}


def label_urls(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and a ``bad`` flag, true if its document is toxic or low quality.

    A page matches a document if its article, without headline and markup, equals the text ignoring whitespace. If
    duplicate texts have conflicting labels, the text is bad when at least half of the labels are. ``bad`` is null for
    a page that matches no labelled document. The join key is the text digest.
    """
    flags = labels.select(
        "doc_id",
        ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"),
    )
    labelled_docs = documents.select("doc_id", "text").join(
        broadcast_if_small(flags), "doc_id"
    )
    by_digest = labelled_docs.groupBy(_digest(F.col("text")).alias("digest")).agg(
        (F.avg("bad") >= 0.5).alias("bad")
    )
    label_lookup = materialize(by_digest).filter(F.col("digest") != _digest(F.lit("")))
    page_digests = materialize(
        pages.select(
            "page_id",
            "url",
            _digest(_extract_article_text(F.col("html"))).alias("digest"),
        )
    )
    return (
        Lookup.measured(label_lookup, ["digest"])
        .attach(page_digests, spread_by="page_id")
        .drop("digest")
    )


def _extract_article_text(html: Column) -> Column:
    text = F.regexp_replace(F.regexp_extract(html, _ARTICLE_BODY, 1), _TAG, "")
    for entity, character in _ESCAPES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _digest(text: Column) -> Column:
    for whitespace in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace))
    return F.sha2(text, 256)
