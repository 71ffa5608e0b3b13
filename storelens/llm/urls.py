"""Filter URLs by explicit rules, falling back to a per-host tree of path templates.

The tree is built one level at a time, for all hosts at once:

1. Numbers and long hex strings in a segment are replaced with ``{n}`` and ``{id}``.
2. Branches with few pages are treated as variable segments, such as names, and become ``*``.
3. Sibling branches with statistically similar bad-label rates are merged, as in ``{de|...}``.

A template is blocked if its bad-label rate, smoothed towards the host's rate, is high, so verdicts
also apply to unlabelled pages. Everything runs as built-in Spark expressions over counts per
normalised path, and a heavily skewed host is still distributed across all tasks.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    format_string,
    get,
    lit,
    nvl2,
    regexp_extract,
    regexp_replace,
    size,
    split,
    translate,
    try_divide,
    when,
)

from storelens.llm.columns import ColumnScope, empty_if_null
from storelens.llm.groups import with_group_aggregates
from storelens.operators.joins import lookup_join
from storelens.sources.scratch import checkpoint_rows, iteration, write_scratch_table

ALLOW, BLOCK = "allow", "block"
# Branches are banded by bad-label rate, then compared within a band by a z-test at the 5% level.
SHARE_BANDS, SIMILAR_Z = 4, 1.96

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host, ASCII lower-cased, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, 2)


def learn_templates(
    pages: DataFrame,
    is_bad: Column,
    url_col: str = "url",
    levels: int = 6,
    min_pages: int = 5,
    prior_weight: float = 4.0,
) -> DataFrame:
    """Learn a ``template`` and its ``bad_share`` for each ``host`` and normalised path (``shape``).

    ``is_bad`` is null for unlabelled pages. A branch needs ``min_pages`` pages to keep its name,
    and as many labels to be merged. The tree is at most ``levels`` deep, and its last level holds
    the remainder of longer paths.

    Each template's rate is smoothed with ``prior_weight`` pseudo-counts at its host's rate. Host
    rates are smoothed with as many good labels, so the rate is zero when there are no labels.
    """
    normalised_urls = pages.select(
        extract_host(col(url_col)).alias("host"),
        _normalise_path(extract_path(col(url_col))).alias("shape"),
        is_bad.alias("is_bad"),
    )
    counts = zip(_COUNT_COLUMNS, (F.count("*"), F.count("is_bad"), count_if("is_bad")))
    leaves = normalised_urls.groupBy("host", "shape").agg(
        *(count.alias(name) for name, count in counts)
    )
    segments = array_remove(split("shape", "/", levels), "")
    with iteration() as checkpoint:
        leaves = checkpoint(leaves.withColumn("template", lit("")))
        for level in range(leaves.agg(F.max(size(segments))).first()[0] or 0):
            leaves = checkpoint(
                _extend_templates(leaves, get(segments, level), min_pages)
            )
        return write_scratch_table(_with_bad_shares(leaves, prior_weight), "templates")


def classify_urls(
    pages: DataFrame,
    templates: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    max_bad_share: float = 0.7,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` to each page.

    The longest matching rule takes precedence, with ties going to the longer host and then to
    block rules. If no rule matches, a page is blocked when its template's ``bad_share`` exceeds
    ``max_bad_share``. Unseen normalised paths are allowed, so learn the templates from the same
    pages, including unlabelled ones.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows get the same
    verdict, and empty input produces an empty result.
    """
    scope = ColumnScope(
        pages, host=extract_host(col(url_col)), path=extract_path(col(url_col))
    )
    normalised_urls = scope.rows.withColumn("shape", _normalise_path(col("path")))
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    template_verdict = when(col("bad_share") > max_bad_share, BLOCK).otherwise(ALLOW)
    classified_urls = lookup_join(
        normalised_urls, templates, ["host", "shape"], "left"
    ).withColumns({"rule": rule[0], "verdict": coalesce(rule[1], template_verdict)})
    return scope.finish(
        classified_urls, "host", "path", "rule", "verdict", "template", "bad_share"
    )


def _normalise_path(path: Column) -> Column:
    """Remove empty path segments and replace hex ids and numbers with placeholders."""
    cleaned_path = btrim(regexp_replace(path, "/{2,}", "/"), lit("/"))
    without_ids = regexp_replace(
        cleaned_path, r"(?<![\w-])[0-9a-fA-F-]{16,}+(?!\w)", "{id}"
    )
    return regexp_replace(without_ids, "[0-9]+", "{n}")


def _extend_templates(leaves: DataFrame, segment: Column, min_pages: int) -> DataFrame:
    """Append each normalised path's next segment, if any, to its template."""
    leaves = leaves.withColumn("segment", segment)
    branch_names = checkpoint_rows(
        _branch_names(leaves.dropna(subset="segment"), min_pages)
    )
    joined_df = lookup_join(
        leaves, branch_names, ["host", "template", "segment"], "left"
    )
    suffix = nvl2("segment", concat(lit("/"), coalesce("name", lit("*"))), lit(""))
    return joined_df.withColumn("template", concat("template", suffix)).drop(
        "segment", "name"
    )


def _with_bad_shares(leaves: DataFrame, prior_weight: float) -> DataFrame:
    totals_df = _with_label_totals(leaves, ["host"], "shape", "host")
    totals_df = _with_label_totals(totals_df, ["host", "template"], "shape", "own")
    host_rate = col("host_bad") / (col("host_labelled") + prior_weight)
    smoothed_rate = (col("own_bad") + prior_weight * host_rate) / (
        col("own_labelled") + prior_weight
    )
    return totals_df.select(
        "host", "shape", "template", smoothed_rate.alias("bad_share")
    )


def _branch_names(leaves: DataFrame, min_pages: int) -> DataFrame:
    """Map each segment with enough pages to a ``name``: its own, or that of its merged branch."""
    parent_keys = ["host", "template"]
    branches = (
        leaves.groupBy(*parent_keys, "segment")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter(col("pages") >= min_pages)
    )
    label_count = col("labelled")
    bad_rate = try_divide("bad", "labelled")
    band = when(
        label_count >= min_pages, F.round(bad_rate * (SHARE_BANDS - 1))
    ).otherwise(-1)
    band_keys = [*parent_keys, "band"]
    banded_df = _with_label_totals(
        branches.withColumn("band", band), band_keys, "segment", "band"
    )
    pooled_rate = try_divide("band_bad", "band_labelled")
    is_similar = label_count * (
        bad_rate - pooled_rate
    ) ** 2 <= SIMILAR_Z**2 * pooled_rate * (1 - pooled_rate)
    flagged_df = banded_df.withColumn("merges", (label_count >= min_pages) & is_similar)
    merged_df = with_group_aggregates(
        checkpoint_rows(flagged_df),
        [*band_keys, "merges"],
        "segment",
        members=(F.sum, lit(1)),
        first=(F.min, "segment"),
    )
    name = when(expr("merges AND members > 1"), format_string("{%s|...}", "first"))
    return merged_df.select(
        *parent_keys, "segment", coalesce(name, "segment").alias("name")
    )


def _with_label_totals(
    df: DataFrame, keys: Sequence[str], salt_col: str, prefix: str
) -> DataFrame:
    aggregates = {f"{prefix}_{name}": (F.sum, name) for name in ("labelled", "bad")}
    return with_group_aggregates(df, keys, salt_col, **aggregates)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return [name, verdict] for the highest-precedence matching rule, or null if none matches."""

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    precedence = lambda rule: (
        len(rule.host + rule.path),
        len(rule.host),
        rule.verdict == BLOCK,
    )
    sorted_rules = sorted(rules, key=precedence, reverse=True)
    return coalesce(*map(match_rule, sorted_rules), lit(None).cast("array<string>"))
