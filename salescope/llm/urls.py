"""URL filters: explicit host and path rules, and a tree of path templates for the rest.

Urls that a rule decides are the labelled examples. Per host, a segment that few of the
urls at its place have, such as a page's number or the words of its title, becomes a
wildcard, which leaves a small tree of path templates. From the host down, branches whose
shares of blocked examples do not differ beyond chance are merged, and what remains
is smoothed towards the level above. A url that no rule decides is blocked when its
template is blocked with high purity. Everything is SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.sources.storage import checkpoint_root

#: The rows of one host may fill a third of a table; they are dealt out to this many tasks.
WAYS = 32


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with its subdomains, below a path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _everywhere(small: DataFrame, ways: int = WAYS) -> DataFrame:
    """``small`` once for every ``way``, so that the rows of one key may be dealt out to as many tasks."""
    return small.withColumn("way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))


def _way(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(WAYS)).cast("int").alias("way")


def usual_segments(paths: DataFrame, one_in: int) -> DataFrame:
    """The segments (``host``, ``node``, ``segment``) that more than one in ``one_in`` urls at their node have.

    A node has fewer than ``one_in`` of them, however many different segments follow it.
    """
    children = paths.where("segment is not null").groupBy("host", "node", "segment").agg(F.sum("urls").alias("urls")).select("*", _way("segment"))
    parts = children.groupBy("host", "node", "way").agg(F.sum("urls").alias("total"))
    totals = parts.drop("total").join(parts.groupBy("host", "node").agg(F.sum("total").alias("total")), ["host", "node"])
    return children.join(totals, ["host", "node", "way"]).where(F.col("urls") * one_in > F.col("total")).select("host", "node", "segment")


def with_templates(paths: DataFrame, depth: int, one_in: int) -> DataFrame:
    """``paths`` with ``nodes``, the node of the template tree at each level from the host down.

    ``paths`` has ``host``, ``head`` (up to ``depth`` segments) and ``urls``. Level by level, a
    segment that is usual at its node stays, and any other becomes a wildcard. A short path
    repeats its last node.
    """
    paths = paths.withColumn("node", F.lit("")).withColumn("nodes", F.array(F.lit("")))
    for level in range(depth):
        paths = paths.withColumn("segment", F.get("head", F.lit(level))).withColumn("way", _way("head")).checkpoint()
        usual = _everywhere(usual_segments(paths, one_in)).withColumn("usual", F.lit(True))
        name = F.when(F.col("usual"), F.col("segment")).otherwise("*")
        node = F.when(F.col("segment").isNull(), F.col("node")).otherwise(F.concat("node", F.lit("/"), name))
        joined = paths.join(usual, ["host", "node", "segment", "way"], "left")
        paths = joined.withColumn("node", node).withColumn("nodes", F.array_append("nodes", F.col("node"))).drop("segment", "way", "usual")
    return paths


def template_purity(paths: DataFrame, depth: int, strength: float, similar: float) -> DataFrame:
    """Smoothed share of blocked examples (``purity``) of each template (``host``, ``node``).

    ``paths`` comes from ``with_templates`` and has ``n`` labelled urls, ``blocked`` ones among them.
    On the way down from the host, branches whose share lies within ``similar`` standard errors
    of their parent's are merged with it. Siblings that lie above it are merged with each
    other, and so are those below; their common share starts from the parent's with the weight of
    ``strength`` urls.
    """
    labelled = paths.groupBy("host", "nodes").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    overall = paths.agg((F.sum("blocked") / F.greatest(F.sum("n"), F.lit(1))).alias("purity"))
    tree = labelled.crossJoin(F.broadcast(overall)).withColumn("purity", F.coalesce("purity", F.lit(0.0)))
    node = lambda level: F.get("nodes", F.lit(level))
    for level in range(depth + 1):
        over = lambda *keys: [F.sum(c).over(Window.partitionBy("host", *keys)).alias(c) for c in ("n", "blocked")]
        parent = node(max(level - 1, 0))
        own = F.struct(*over(node(level)))
        tree = tree.withColumn("own", own)
        n = F.greatest(F.col("own.n"), F.lit(1))
        differs = F.col("own.blocked") / n - F.col("purity")
        error = F.sqrt(F.col("purity") * (1 - F.col("purity")) / n)
        ended = (node(level) == parent) if level else F.lit(False)
        side = F.when(ended | (F.col("own.n") == 0) | (F.abs(differs) <= similar * error), 0).otherwise(F.signum(differs).cast("int"))
        tree = tree.withColumn("side", side).withColumn("merged", F.struct(*over(parent, F.col("side"))))
        share = (F.col("merged.blocked") + strength * F.col("purity")) / (F.col("merged.n") + strength)
        tree = tree.withColumn("purity", F.when(F.col("side") == 0, F.col("purity")).otherwise(share))
    return tree.select("host", node(depth).alias("node"), "purity")


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    min_purity: float = 0.8,
    strength: float = 5.0,
    similar: float = 2.0,
    depth: int = 4,
    one_in: int = 20,
) -> DataFrame:
    """Host, path, deciding rule and verdict of every url, one row per input row.

    Columns: ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, or
    null) and ``verdict`` (``allow`` or ``block``). A url that no rule decides is blocked when the
    purity of its template is ``min_purity`` or more. Templates tell the first ``depth`` segments
    of a path apart; what follows them, however long, belongs to the same template.

    A null url, or one without ``://``, has an empty host and path; it is judged by
    the share over all hosts, as is a host without any decided url. Repeated rows get the same
    verdict and count as examples each; an empty table gives an empty table.
    """
    checkpoint_root(pages.sparkSession)
    url = F.col(url_col).cast("string")
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    pick = lambda value: F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in longest_first), F.lit(None).cast("string"))
    segments = F.filter(F.split(F.translate("path", UPPER, LOWER), "/"), lambda s: s != "")
    rows = (
        pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
        .withColumn("rule", pick(lambda r: r.host + r.path))
        .withColumn("ruled", pick(lambda r: r.verdict))
        .withColumn("head", F.slice(segments, 1, depth))
    )
    known = rows.groupBy("host", "head").agg(F.count(F.lit(1)).alias("urls"), F.count("ruled").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    paths = with_templates(known, depth, one_in).checkpoint()
    blocked = template_purity(paths, depth, strength, similar).where(F.col("purity") >= min_purity).select("host", "node")
    # Only what is to be blocked is joined with the pages.
    heads = paths.select("host", "node", "head", _way("head")).join(_everywhere(blocked), ["host", "node", "way"], "left_semi")
    judged = rows.join(heads.select("host", "head", F.lit("block").alias("found")), ["host", "head"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", "found", F.lit("allow")).alias("verdict"))
