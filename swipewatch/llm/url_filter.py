"""URL filtering by explicit rules and by path templates learnt from labelled URLs. No Python runs on executors.

The paths of each host form a prefix tree. At each level, from the root down, variable segments become wildcards and
branches with similar label distributions are merged, so that their subtrees pool their label counts. Each path maps
to a template such as ``/tag/*/page/{n}``. If nearly all labelled URLs of a template are bad, all its URLs are blocked.

The tree is never collected on a single node. Each level takes a few aggregations over the distinct normalized paths,
and skew from large hosts is handled by partial aggregation and salted lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.columns import lower_ascii, pack_rows, unpack_rows
from swipewatch.operators.lookup import Lookup
from swipewatch.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Variable path parts that a regex alone can detect: UUIDs and long hex ids first, then any other number.
_VARIABLE_PARTS = {
    "{id}": r"(?<!\p{Alnum})(?:\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}+)(?!\p{Alnum})",
    "{n}": r"(?<!%)(?<!%\p{XDigit})\d+",
}
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for learning and scoring path templates.

    A segment with fewer than ``min_support`` URLs is rare, and ``min_variants`` or more rare siblings become ``*``.
    Other siblings with at least ``min_labels`` labels are compared with the one that has the most labels, say ``en``.
    Those whose bad URL rate is within ``max_z`` standard errors of its rate merge with it into ``~en``. From depth
    ``levels`` on, the rest of a path is treated as one segment.

    A template's purity is its bad URL rate, smoothed with ``prior_weight`` pseudo-counts, of which a fraction
    ``prior_share`` are bad. Templates with a purity of at least ``min_purity`` are blocked.
    """

    min_support: int = 5
    min_variants: int = 3
    min_labels: int = 10
    max_z: float = 1.96
    levels: int = 6
    prior_share: float = 0.1
    prior_weight: float = 2.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` based on the ``url`` column.

    The longest matching rule sets the verdict, and block takes precedence on ties. If no rule matches, the template
    sets it. Templates are learnt from the boolean column ``is_bad``, which is null for unlabelled rows. If it is null
    or omitted, the matching rule's verdict is used as the label, so templates also generalize rules to similar URLs.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and fragment. Both are empty
    for a null URL or one without ``://``. Without labels nothing is blocked. Duplicate rows are all counted and
    returned. Other columns pass through unless their names collide with an output column.
    """
    url = F.coalesce("url", F.lit(""))
    parsed = pack_rows(
        pages,
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        (F.lit(None) if is_bad is None else is_bad).cast("boolean").alias("bad"),
    )
    urls = parsed.withColumns(
        {"fitting": _match_longest_rule(rules), "shape": _normalize_path(F.col("path"))}
    )
    urls = urls.withColumn("bad", F.coalesce("bad", F.col("fitting.verdict") == BLOCK))
    templates = materialize(
        learn_templates(urls, tree).select("host", "shape", "template", "purity")
    )
    template_verdict = F.when(F.col("purity") >= tree.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return unpack_rows(
        Lookup.measured(templates, ["host", "shape"]).attach(urls, spread_by="path"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("fitting.rule"),
        verdict=F.coalesce("fitting.verdict", template_verdict),
        template=F.col("template"),
        purity=F.col("purity"),
    )


def learn_templates(
    urls: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Learn a ``template`` and ``purity`` per normalized path (``shape``) from ``host``, ``path`` and ``bad``."""
    leaves = urls.groupBy("host", _normalize_path(F.col("path")).alias("shape")).agg(
        F.count("*").alias("n_urls"),
        F.count("bad").alias("n_labelled"),
        F.count_if("bad").alias("n_bad"),
    )
    leaves = materialize(leaves.withColumn("template", F.lit("")))
    segments = F.split("shape", "/", tree.levels + 1)
    for level in range(1, leaves.agg(F.max(F.size(segments))).first()[0] or 0):
        with_segment = leaves.withColumn("segment", F.get(segments, level))
        with_branch = _join_lookup(
            with_segment,
            _branch_names(with_segment, tree),
            ["host", "template", "segment"],
            "shape",
        )
        leaves = materialize(
            with_branch.withColumn(
                "template", F.concat_ws("/", "template", "name")
            ).select(leaves.columns)
        )

    purity = (F.sum("n_bad") + tree.prior_weight * tree.prior_share) / (
        F.sum("n_labelled") + tree.prior_weight
    )
    purities = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    return _join_lookup(leaves, purities, ["host", "template"], "shape")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _normalize_path(path: Column) -> Column:
    for wildcard, pattern in _VARIABLE_PARTS.items():
        path = F.regexp_replace(path, pattern, wildcard)
    return path


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    return Lookup.measured(materialize(lookup_df), join_keys).attach(
        df, spread_by=spread_by
    )


def _branch_names(leaves: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Assign a branch ``name`` to each ``segment`` under each host's current ``template`` prefix."""
    parent_keys = ["host", "template"]
    active_leaves = leaves.filter(F.col("segment").isNotNull())
    branches = materialize(
        active_leaves.groupBy(*parent_keys, "segment").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
    )
    is_rare = F.col("n_urls") < tree.min_support
    is_testable = ~is_rare & (F.col("n_labelled") >= max(tree.min_labels, 1))
    sibling_stats = branches.groupBy(*parent_keys).agg(
        F.count_if(is_rare).alias("n_rare"),
        F.count_if(is_testable).alias("n_testable"),
        F.max(F.when(is_testable, F.struct("n_labelled", "segment", "n_bad"))).alias(
            "trunk"
        ),
    )
    reference = F.col("trunk")
    pooled_rate = (F.col("n_bad") + reference.n_bad) / (
        F.col("n_labelled") + reference.n_labelled
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), "n_labelled") + 1 / reference.n_labelled)
    )
    rate_diff = (
        F.try_divide("n_bad", "n_labelled") - reference.n_bad / reference.n_labelled
    )
    is_similar = (
        is_testable
        & (F.col("n_testable") > 1)
        & (rate_diff * rate_diff <= tree.max_z**2 * variance)
    )
    name = (
        F.when(is_rare & (F.col("n_rare") >= tree.min_variants), "*")
        .when(is_similar, F.concat(F.lit("~"), reference.segment))
        .otherwise(F.col("segment"))
    )
    return _join_lookup(branches, sibling_stats, parent_keys, "segment").select(
        *parent_keys, "segment", name.alias("name")
    )
