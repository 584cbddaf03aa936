"""Filter URLs with explicit allow/block rules and learned path templates, using only built-in Spark functions.

Each host's paths form a prefix tree. Segments that look like numbers or ids are first replaced with wildcards.
Then, level by level, a branch is merged into its parent's ``*`` wildcard if it is rare or its bad-page rate does
not differ significantly from its siblings'. The subtrees of merged branches pool their counts. This yields
templates such as ``/tag/*``, which are blocked if their smoothed bad-page rate is high.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.skew import lookup_join
from txnrisk.sources.scratch import stage, stage_and_check_any

# (regex, wildcard) pairs for variable path parts, applied in order: hexadecimal ids and UUIDs, then numbers.
VARIABLE_PARTS = (
    (r"(?<![0-9a-z])(?=[a-f-]{0,32}[0-9])[0-9a-f][0-9a-f-]{11,}(?![0-9a-z])", "{id}"),
    (r"[0-9]+", "{n}"),
)

COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class UrlRule(NamedTuple):
    """A rule that matches paths starting with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and scoring path templates.

    At any depth, a branch stays separate only if it has at least ``min_urls`` URLs and a bad-page rate more than
    ``min_z`` standard errors from its siblings'. If fewer than ``min_urls`` URLs extend past a template, no branch
    can qualify and their suffixes collapse into a final ``*``. A template's rate is smoothed towards its host's,
    and the host's towards the global rate, with a prior weight of ``smoothing`` labelled pages. Templates with a
    rate above ``max_bad_share`` are blocked.
    """

    min_urls: int = 5
    min_z: float = 3.0
    smoothing: float = 5.0
    max_bad_share: float = 0.6


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return (``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``bad_share``) per input row.

    ``pages`` must have ``page_id`` and ``url``; ``is_bad`` is the page label, null if unknown. The longest matching
    rule sets the verdict (``allow`` or ``block``), and ``block`` wins ties. Otherwise the template's score is used.

    The host follows the first ``://`` and is ASCII-lowercased, and the path ends before ``?`` or ``#``. Both are
    empty if the URL is null or lacks ``://``. Hosts with no labelled pages are allowed by default. Duplicate rows
    are all counted and returned, and other columns are ignored. Empty input produces empty output.
    """
    url_parts = [
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    host = F.translate(url_parts[0], string.ascii_uppercase, string.ascii_lowercase)
    urls = pages.select(
        "page_id",
        host.alias("host"),
        url_parts[1].alias("path"),
        is_bad.alias("is_bad"),
    )
    urls = stage(urls.withColumn("shape", _normalize_path(F.col("path"))))

    scored_urls = lookup_join(
        urls, stage(_score_path_patterns(urls, settings)), ["host", "shape"]
    )
    rule = _longest_matching_rule(rules)
    template_verdict = F.when(
        F.col("bad_share") > settings.max_bad_share, "block"
    ).otherwise("allow")
    verdict = F.coalesce(rule["verdict"], template_verdict).alias("verdict")
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "template",
        "bad_share",
    )


def is_low_quality_page(
    html_col: str = "html", min_words: int = 10, max_spam_ratio: float = 0.25
) -> Column:
    """Heuristically flag unlabelled pages whose visible text has too many symbols or repeated words.

    The result is null if the page is null or has fewer than ``min_words`` words.
    """
    visible_text = F.regexp_replace(
        html_col, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>", " "
    )
    n_words = F.regexp_count(visible_text, F.lit(r"\S+"))
    n_spam_markers = F.regexp_count(
        visible_text, F.lit(r"[|#*$%]|!!|(?<!\S)(\S++)(?=\s+\1(?!\S))")
    )
    return F.when(n_words >= min_words, n_spam_markers > max_spam_ratio * n_words)


def _normalize_path(path: Column) -> Column:
    """Lowercase the path, replace its variable parts with wildcards and strip trailing slashes."""
    normalized = F.lower(path)
    for pattern, wildcard in VARIABLE_PARTS:
        normalized = F.regexp_replace(normalized, pattern, wildcard)
    return F.rtrim(normalized, F.lit("/"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of each row's longest matching rule, or null if none matches."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a rule's verdict is allow or block, not {sorted(invalid_verdicts)}"
        )
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _sum_counts(df: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in COUNT_COLUMNS)
    )


def _score_path_patterns(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return (``host``, ``shape``, ``template``, ``bad_share``) for each distinct host and path pattern."""
    counts = (
        F.count("*").alias("n_urls"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    patterns = urls.groupBy("host", "shape").agg(*counts)
    segments = F.filter(F.split("shape", "/"), lambda _, index: index > 0)
    patterns = stage(patterns.withColumns({"rest": segments, "template": F.lit("")}))
    has_remaining, global_rate = patterns.selectExpr(
        "any(size(rest) > 0)", "try_divide(sum(n_bad), sum(n_labelled))"
    ).first()
    while has_remaining:
        patterns, has_remaining = stage_and_check_any(
            _extend_templates(patterns, settings), "size(rest) > 0"
        )

    def smooth_bad_rate(prior: Column) -> Column:
        return F.try_divide(
            F.col("n_bad") + settings.smoothing * prior,
            F.col("n_labelled") + settings.smoothing,
        )

    hosts = _sum_counts(patterns, ["host"]).filter("n_labelled > 0")
    hosts = hosts.select(
        "host", smooth_bad_rate(F.lit(global_rate or 0.0)).alias("host_share")
    )
    templates = lookup_join(
        _sum_counts(patterns, ["host", "template"]), hosts, ["host"]
    )
    templates = templates.select(
        "host", "template", smooth_bad_rate(F.col("host_share")).alias("bad_share")
    )
    return lookup_join(
        patterns.select("host", "shape", "template"), templates, ["host", "template"]
    )


def _extend_templates(patterns: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Move segments from each pattern's ``rest`` to its template, up to and including the next branch point.

    A template's patterns share a common prefix (``trunk``) until they branch. All levels can therefore be evaluated
    at once, and the number of passes depends on the number of branch points along a path rather than its depth.
    """
    # Use a hash as the join key, since the template is too long to repeat for every segment of a deep path.
    nodes = patterns.withColumn(
        "node", F.unhex(F.sha2(F.concat("host", "template"), 256))
    )
    steps = stage(_steps(nodes, settings))
    levels = steps.groupBy("node", "level").agg(
        F.expr("min(step) as step"), F.expr("min(step) < max(step) as forks")
    )
    common_prefixes = (
        levels.groupBy("node")
        .agg(
            F.expr("min(if(forks, level, null)) as fork"),
            F.expr("sort_array(collect_list((level, step))) as steps"),
        )
        .selectExpr(
            "node",
            "fork as level",
            "slice(steps.step, 1, coalesce(fork, size(steps))) as trunk",
        )
    )
    branch_points = lookup_join(nodes, common_prefixes, ["node"]).withColumns(
        {
            "template": F.expr("concat_ws('/', template, slice(trunk, 1, size(rest)))"),
            "segment": F.expr("get(rest, coalesce(array_size(trunk), 0))"),
            "rest": F.expr(
                "if(level is null, array(), slice(rest, level + 2, size(rest)))"
            ),
        }
    )
    extended = lookup_join(
        branch_points.drop("trunk"),
        steps.filter("step != '*'"),
        ["node", "level", "segment"],
    )
    step = F.when(F.col("segment").isNotNull(), F.coalesce("step", F.lit("*")))
    return extended.withColumn("template", F.concat_ws("/", "template", step)).select(
        *patterns.columns
    )


def _steps(nodes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return (``node``, ``level``, ``segment``, ``step``), where ``step`` is the segment, or ``*`` if it is merged.

    ``level`` is the zero-based depth below the node. Levels with too few URLs are omitted so that the suffix collapses.
    """
    level_keys = ["node", "level"]
    segments = nodes.selectExpr(
        "node", *COUNT_COLUMNS, "posexplode(rest) as (level, segment)"
    )
    counts = lookup_join(
        _sum_counts(segments, [*level_keys, "segment"]),
        _sum_counts(segments, level_keys, "all_"),
        level_keys,
    )
    counts = counts.filter(f"all_n_urls >= {settings.min_urls}")

    n_labelled, n_bad, total_labelled, total_bad = map(
        F.col, ("n_labelled", "n_bad", "all_n_labelled", "all_n_bad")
    )
    pooled_rate = F.try_divide(total_bad, total_labelled)
    rate_diff = F.try_divide(n_bad, n_labelled) - F.try_divide(
        total_bad - n_bad, total_labelled - n_labelled
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(
            total_labelled, n_labelled.cast("double") * (total_labelled - n_labelled)
        )
    )
    is_significant = F.abs(rate_diff) > settings.min_z * F.sqrt(variance)
    has_no_siblings = F.col("n_urls") == F.col("all_n_urls")
    keep_segment = (F.col("n_urls") >= settings.min_urls) & (
        is_significant | has_no_siblings
    )
    return counts.select(
        "node",
        "level",
        "segment",
        F.when(keep_segment, F.col("segment")).otherwise("*").alias("step"),
    )
