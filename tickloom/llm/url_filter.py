"""Filter URLs using explicit rules and path templates learned from those rules.

Each host's paths form a prefix tree, which is generalized level by level. Numbers and identifiers
become placeholders, rare segments become `*`, and sibling branches with similar block rates are
merged so that their subtrees share label counts. A URL that matches no rule is blocked if the
smoothed block rate of its template's labelled URLs meets the purity threshold.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import join_lookup
from tickloom.scratch import materialize, store

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Applied in order. The first two escape literal characters that could be mistaken for wildcards.
_PLACEHOLDERS = {
    r"\*": "%star",
    r"\{": "%brace",
    r"\b[0-9a-fA-F][0-9a-fA-F-]{15,}+": "{id}",
    r"[0-9]+": "{n}",
}
_COUNT_COLUMNS = ("urls", "labelled", "blocked")
_NODE_KEY_COLUMNS = ["host", "template"]


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths by the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    A segment seen in fewer than `min_support` URLs becomes a wildcard. Branches with at least that
    many labels are merged if their block rate is within `z_limit` standard errors of their
    parent's; those outside that range are merged if their rates round to the same multiple of
    `share_step`. Segments deeper than `max_depth` collapse into a single `**`. A template is
    blocked if its purity (the block rate after adding `smoothing` pseudocounts to each class) is
    at least `min_purity`.
    """

    min_support: int = 3
    z_limit: float = 1.96
    share_step: float = 0.2
    max_depth: int = 6
    smoothing: float = 1.0
    min_purity: float = 0.8


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify (page_id, url) rows as allowed or blocked.

    Returns page_id, host, path, rule, verdict, template and purity. The longest matching rule takes
    precedence, and "block" wins ties. Rule verdicts also serve as training labels for the tree;
    the nullable boolean `is_bad` can label pages that match no rule.

    A null URL, or one without `://`, has an empty host and path. A template without labels has
    purity 0.5. Duplicate rows are counted and returned once per occurrence, and ids may be null.
    Other columns are ignored, and empty input produces an empty result.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        F.lit(is_bad).cast("boolean").alias("is_bad"),
    ).withColumns(
        {
            "ruling": _matching_rule(rules),
            "shape": _normalized_path_segments(settings.max_depth),
        }
    )

    label = F.coalesce(F.col("ruling.verdict") == BLOCK, "is_bad")
    routes_df = urls_df.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("blocked"),
    )
    scored_df = _with_purity(_with_templates(routes_df, settings), settings.smoothing)
    predicted_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return join_lookup(urls_df, scored_df, ["host", "shape"], key_rows="urls").select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", predicted_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _matching_rule(rules: Sequence[Rule]) -> Column:
    match_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule:string, verdict:string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    ):
        rule_struct = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        match_expr = match_expr.when(rule.fits(), rule_struct)
    return match_expr


def _normalized_path_segments(max_depth: int) -> Column:
    """Split the path into segments, replacing numbers and identifiers with placeholders."""
    path = F.col("path")
    for pattern, placeholder in _PLACEHOLDERS.items():
        path = F.regexp_replace(path, pattern, placeholder)
    truncated_path = F.regexp_replace(
        path, f"(?s)^((?:/[^/]*+){{{max_depth}}})/.*", "$1/**"
    )
    return F.slice(F.split(truncated_path, "/"), 2, max_depth + 1)


def _count_aggregates(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _with_templates(routes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Build templates breadth-first across all hosts, adding one generalized segment per level."""
    roots = store(
        routes_df.withColumn("template", F.lit("")), depth=F.max(F.size("shape"))
    )
    routes_df = roots.frame
    for level in range(roots.metrics["depth"] or 0):
        routes_df = routes_df.withColumn("segment", F.get("shape", level))
        branches_df = (
            routes_df.where("segment IS NOT NULL")
            .groupBy(*_NODE_KEY_COLUMNS, "segment")
            .agg(*_count_aggregates())
        )
        names_df = _merge_branch_names(materialize(branches_df), settings)
        joined_df = join_lookup(
            routes_df, names_df, [*_NODE_KEY_COLUMNS, "segment"], "left"
        )
        extended_df = joined_df.withColumn(
            "template", F.concat_ws("/", "template", "name")
        )
        routes_df = materialize(extended_df.drop("segment", "name"))
    return routes_df


def _merge_branch_names(branches_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each branch to its `name` after merging: its own segment, `{first..last}` or `*`."""
    parents_df = branches_df.groupBy(*_NODE_KEY_COLUMNS).agg(
        *_count_aggregates("parent_"), F.count("*").alias("branches")
    )
    parent_rate = F.try_divide("parent_blocked", "parent_labelled")
    block_rate = F.try_divide("blocked", "labelled")
    standard_error = F.sqrt(F.try_divide(parent_rate * (1 - parent_rate), "labelled"))
    # Segments never contain a slash, so they cannot collide with the slash-prefixed group keys.
    group_key = (
        F.when(F.col("urls") < settings.min_support, "/rare")
        .when(F.col("labelled") < settings.min_support, F.col("segment"))
        .when(
            F.abs(block_rate - parent_rate) <= settings.z_limit * standard_error,
            "/usual",
        )
        .otherwise(
            F.concat(
                F.lit("/"), F.round(block_rate / settings.share_step).cast("string")
            )
        )
    )
    keyed_df = join_lookup(
        branches_df, parents_df, _NODE_KEY_COLUMNS, key_rows="branches"
    ).withColumn("kind", group_key)

    first, last = F.min("segment"), F.max("segment")
    merged_name = (
        F.when(F.col("kind") == "/rare", "*")
        .when(first == last, first)
        .otherwise(F.format_string("{%s..%s}", first, last))
    )
    names_df = keyed_df.groupBy(*_NODE_KEY_COLUMNS, "kind").agg(
        merged_name.alias("name"), F.count("*").alias("merged")
    )
    joined_df = join_lookup(
        keyed_df, names_df, [*_NODE_KEY_COLUMNS, "kind"], key_rows="merged"
    )
    return joined_df.select(*_NODE_KEY_COLUMNS, "segment", "name")


def _with_purity(routes_df: DataFrame, smoothing: float) -> DataFrame:
    purity = F.try_divide(
        F.sum("blocked") + smoothing, F.sum("labelled") + 2 * smoothing
    )
    templates_df = routes_df.groupBy(*_NODE_KEY_COLUMNS).agg(
        purity.alias("purity"), F.count("*").alias("routes")
    )
    scored_df = join_lookup(
        routes_df, templates_df, _NODE_KEY_COLUMNS, key_rows="routes"
    )
    return scored_df.select("host", "shape", "urls", "template", "purity")
