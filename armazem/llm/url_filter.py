"""Judge URLs by host rules and by a tree of path templates per host.

Where no rule fits, a URL is judged by what labelled URLs of the same template were. The
tree is built level by level under each host: a path segment that holds a digit becomes a
wildcard, and so do the segments of a level where most URLs have one of their own. Segments
that a rule names stay branches of their own, so that its verdicts do not spread. Sibling branches whose block
rates do not differ significantly are merged. A template is blocked when its rate,
smoothed toward one half, is high; one without labelled URLs never is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.session import cut_lineage

DEPTH = 3
#: A level is variable with more segments than this, if they are also more than this share of its URLs.
MOST_SEGMENTS = 30
VARIABLE = 0.5
#: Two-sided 5 % bound of the normal distribution.
DIFFERENT = 1.96


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _first_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Longest rule that fits, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(action)).otherwise(verdict)
    return rule, verdict


def _named(rules: Sequence[tuple[str, str]], level: int) -> Column:
    """Whether a rule names the column ``segment`` at this level; its last piece may be a beginning."""
    named = F.lit(False)
    for path in {text.partition("/")[2] for _, text in rules}:
        pieces = path.split("/")
        if level < len(pieces) and pieces[level]:
            named = named | (F.col("segment").startswith(pieces[level]) if level == len(pieces) - 1 else F.col("segment") == pieces[level])
    return named


def _templates(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Give each (host, shape) its template, after widening variable levels."""
    nodes = urls.withColumn("template", F.lit(""))
    for level in range(DEPTH):
        nodes = nodes.withColumn("segment", F.coalesce(F.get(F.split(F.substring("shape", 2, 1 << 30), "/"), F.lit(level)), F.lit("")))
        wide = (
            nodes.where(~_named(rules, level)).groupBy("host", "template")
            .agg(F.approx_count_distinct("segment").alias("kinds"), F.sum("urls").alias("urls"))
            .where((F.col("kinds") > MOST_SEGMENTS) & (F.col("kinds") > VARIABLE * F.col("urls"))).select("host", "template", F.lit("*").alias("any"))
        )
        nodes = nodes.join(wide, ["host", "template"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.when(_named(rules, level), F.col("segment")).otherwise(F.coalesce("any", "segment")))
        ).drop("any", "segment")
    return nodes


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_column: str = "page_id",
    url_column: str = "url",
    least_purity: float = 0.7,
    weight: float = 2.0,
) -> DataFrame:
    """Allow or block every URL.

    ``rules`` are pairs such as ``("block", "example.com/en/")``. A rule fits its host and
    all subdomains when the path starts with the rule's; the longest that fits decides, and
    its verdicts are the labels from which templates learn. Other URLs are blocked when the
    share of blocked labels in their template, with ``weight`` labels of either kind
    added, is ``least_purity`` or more.

    Returns one row per input row: the id column, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` (``allow`` or ``block``) and ``template`` (null where a rule decided).

    A null URL or one without ``://`` has an empty host and path and shares a template with
    its like. Ids may be null or repeat. Without labels every URL is allowed. Other columns
    of ``pages`` are not read.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    rule, decided = _first_rule(rules)
    shape = F.regexp_replace(F.regexp_replace("path", r"[^/0-9]*+[0-9][^/]*+", "*"), r"/+$", "")
    judged = (
        pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
        .select("*", rule.alias("rule"), decided.alias("decided"), shape.alias("shape"))
    )
    label = F.when(F.col("decided") == "block", 1).when(F.col("decided") == "allow", 0)
    shapes = cut_lineage(judged.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("urls"), F.count(label).alias("labels"), F.coalesce(F.sum(label), F.lit(0)).alias("blocked")))
    nodes = cut_lineage(_templates(shapes, rules))
    branches = nodes.groupBy("host", "template").agg(F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked"))
    branches = branches.withColumn("parent", F.regexp_extract("template", r"^(.*)/[^/]*/[^/]*$", 1))
    parents = branches.where("labels > 0").groupBy("host", "parent").agg(F.sum("labels").alias("all_labels"), F.sum("blocked").alias("all_blocked"))
    pooled = F.col("all_blocked") / F.col("all_labels")
    error = F.sqrt(pooled * (1 - pooled) / F.col("labels"))
    alike = F.abs(F.col("blocked") / F.greatest("labels", F.lit(1)) - pooled) <= DIFFERENT * error
    merged = (F.col("labels") > 0) & alike
    blocked, labels = F.when(merged, F.col("all_blocked")).otherwise(F.col("blocked")), F.when(merged, F.col("all_labels")).otherwise(F.col("labels"))
    purity = (blocked + weight) / (labels + 2 * weight)
    bad = branches.join(parents, ["host", "parent"], "left").select("host", "template", (purity >= least_purity).alias("bad"))
    verdicts = nodes.select("host", "shape", "template").join(bad, ["host", "template"])
    learned = F.when(F.coalesce("bad", F.lit(False)), F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(verdicts, ["host", "shape"], "left").select(
        id_column, "host", "path", "rule",
        F.coalesce("decided", learned).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("template")).alias("template"),
    )
