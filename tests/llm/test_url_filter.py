"""Tests for URL rules and learned path templates, using synthetic sites."""

import pytest
from pyspark.sql import functions as F

from swipewatch.llm.jobs import URL_RULES, url_verdicts
from swipewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    TemplateTreeConfig,
    classify_urls,
)
from tests.llm import support
from tests.llm.support import table, sort_for_comparison, with_clashing_columns

SLUGS = [first + second for first in "ghjk" for second in "mnpq"]


def pages(spark, rows):
    return table(spark, rows, url="string", spam="bool")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://WWW.Example.com/en/A?x=/y#z",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://www.a.example.com/en/1",
            "www.a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", ALLOW),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, ALLOW),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
        ("ftp://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", BLOCK),
        ("://net/es/" + "x" * 50_000, "net", "/es/" + "x" * 50_000, "net/es/", BLOCK),
        ("example.com/en/1", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    result_df = classify_urls(
        with_clashing_columns(pages(spark, [row[:1] for row in expected])), URL_RULES
    )
    actual = result_df.collect()
    assert sort_for_comparison(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ) == sort_for_comparison(expected)
    assert support.preserves_colliding_columns(actual)
    assert not support.has_python_operator(result_df)


def test_pools_labels_across_variable_segments_and_similar_branches(cramped):
    rows = [
        (f"http://a.org/tag/{slug}/{n}", True if n < 12 else None)
        for n, slug in enumerate(SLUGS)
    ]
    rows += [(f"http://b.org/tag/{slug}/1", None) for slug in SLUGS]
    rows += [(f"http://a.org/help/{n}", None) for n in range(20)]
    rows += [(f"http://a.org/few/{n:032x}", True if n < 2 else None) for n in range(6)]
    for section in ("en", "de"):
        rows += [(f"http://c.org/{section}/news/{n}", False) for n in range(12)]
        rows += [
            (f"http://c.org/{section}/ads/{n}", True if n < 4 else None)
            for n in range(6)
        ]
    rows += [(f"http://c.org/bets/news/{n}", n > 0) for n in range(15)]
    rules = [Rule(ALLOW, "a.org", "/tag/gm/")]
    classified = classify_urls(pages(cramped, rows), rules, F.col("spam")).collect()
    actual = {
        row.url.removeprefix("http://"): (
            row.template,
            round(row.purity, 3),
            row.verdict,
        )
        for row in classified
    }

    assert len(classified) == len(rows)
    assert actual["a.org/tag/kq/15"] == ("/tag/*/{n}", round(12.2 / 14, 3), BLOCK)
    assert actual["a.org/tag/gm/0"] == ("/tag/*/{n}", round(12.2 / 14, 3), ALLOW)
    assert actual["b.org/tag/kq/1"] == ("/tag/*/{n}", 0.1, ALLOW)
    assert actual["a.org/help/3"] == ("/help/{n}", 0.1, ALLOW)
    assert actual[f"a.org/few/{5:032x}"] == ("/few/{id}", 0.55, ALLOW)
    assert (
        actual["c.org/de/ads/5"]
        == actual["c.org/en/ads/5"]
        == ("/~en/ads/{n}", 0.82, BLOCK)
    )
    assert actual["c.org/de/news/5"] == ("/~en/news/{n}", round(0.2 / 26, 3), ALLOW)
    assert actual["c.org/bets/news/0"] == ("/bets/news/{n}", round(14.2 / 17, 3), BLOCK)


def test_tree_learns_from_rules_and_collapses_deep_paths(spark):
    rules = [Rule(BLOCK, "a.org", f"/out/{slug}") for slug in SLUGS[:8]] + [
        Rule(ALLOW, "a.org", "/out/gm")
    ]
    rows = [(f"http://a.org/out/{slug}{'/deep' * 500}",) for slug in SLUGS]
    actual = classify_urls(
        pages(spark, rows), rules, tree=TemplateTreeConfig(levels=2)
    ).collect()
    assert {(row.template, row.verdict) for row in actual} == {("/out/*", BLOCK)}
    assert sum(row.rule is None for row in actual) == 8


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    assert classify_urls(pages(spark, [])).collect() == []
    with pytest.raises(ValueError, match="a verdict is"):
        Rule("deny", "a.org")


def test_url_verdicts_learns_from_labels_of_matching_documents(spark, tmp_path):
    # The pages, documents and labels are synthetic. The last page of each section is unlabeled.
    sections = {"junk": (0, 0), "rants": (1, 1), "news": (1, 0)}
    doc_sections = list(enumerate(name for name in sections for _ in range(10)))
    html = "<nav>Menu</nav><article><h1>Title</h1><p><b>Q&amp;A &lt;{}&gt;<br><p>More.</p></article>"
    page_rows = [
        (100 + n, f"http://site.example/{name}/{n}", html.format(n))
        for n, name in doc_sections
    ]
    labels = [(n, *sections[name]) for n, name in doc_sections if n % 10 < 9]
    tables = {
        "pages": table(spark, page_rows, page_id="int64", url="string", html="string"),
        "documents": support.make_corpus(
            spark, [(n, f"Q&A <{n}>\nMore.") for n, _ in doc_sections]
        ),
        "labels": table(spark, labels, doc_id="int64", quality="int32", toxic="int32"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    actual = (
        url_verdicts(spark, str(tmp_path))
        .select("page_id", "rule", "verdict")
        .collect()
    )
    assert sorted(actual) == [
        (100 + n, None, ALLOW if name == "news" else BLOCK) for n, name in doc_sections
    ]
