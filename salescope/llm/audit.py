"""What each filter removes, depending on the order in which filters are applied.

For every filter the ids of the documents that fail it are stored once. A left-semi join
with such a table gives what the filter removes, a left-anti join what survives it. Taking
the filters in turn splits all documents by what they fail, and that answers every order:
a document survives the filters before a step when it fails none of them. What survives
up to a filter but fails it is removed there, what fails it but was gone is redundant,
and labels are lost with the documents that carry them.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.sources.storage import scratch_path, stored

#: Rows whose text is equal are dealt out to this many groups before their smallest id is looked up.
SPREAD = 64

#: Failure conditions on a document's own ``text`` and ``words``: short, repetitive, many capital letters, signs of markup.
OWN_FAILURES = {
    "A": "size(words) < 100",
    "B": "100L * size(array_distinct(words)) < 80L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 10L * length(text)",
    "D": "text rlike '[#$%&*|]'",
}


def smallest_ids(rows: DataFrame) -> DataFrame:
    """``rows`` (``row``, ``doc_id``, ``digest``) with the smallest id of each digest as ``first_id``.

    A digest may belong to a third of all rows. They are aggregated in ``SPREAD`` groups,
    and each group meets only its own copy of the result.
    """
    spread = rows.withColumn("part_of", F.pmod(F.xxhash64("row"), F.lit(SPREAD)))
    groups = spread.groupBy("digest", "part_of").agg(F.min("doc_id").alias("first_id"))
    smallest = groups.groupBy("digest").agg(F.min("first_id").alias("first_id"))
    return spread.join(groups.select("digest", "part_of").join(smallest, "digest"), ["digest", "part_of"]).drop("part_of")


def failing_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> tuple[DataFrame, dict[str, DataFrame]]:
    """All documents (``row``, ``doc_id``, ``part``) and for each filter the table of failing ``row`` ids.

    Filter E fails documents whose text is equal to that of a smaller id. ``row`` tells
    repeated ids apart.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text")
    )
    fails = F.array_compact(F.array(*(F.when(F.expr(condition), f) for f, condition in OWN_FAILURES.items())))
    words = F.array_remove(F.split("text", r"[ \t\n\x0B\f\r]+"), "")
    measured = stored(rows.withColumn("words", words).select("row", "doc_id", "part", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), fails.alias("fails")), "audited-documents")
    copies = smallest_ids(measured.select("row", "doc_id", "digest")).where("doc_id > first_id").select("row", F.lit("E").alias("filter"))
    path = scratch_path(docs.sparkSession, "failing-ids")
    measured.select("row", F.explode("fails").alias("filter")).unionByName(copies).write.partitionBy("filter").parquet(path)
    tables = docs.sparkSession.read.schema("row long, filter string").parquet(path)
    return measured.select("row", "doc_id", "part"), {f: tables.where(F.col("filter") == f).select("row") for f in (*OWN_FAILURES, "E")}


def failed_sets(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``failed``, the letters of all filters that each of them fails.

    One filter after the other splits the rows into those whose id is in its table and
    the survivors. Each split is stored, so the next one joins it once.
    """
    rows = rows.withColumn("failed", F.lit(""))
    for letter, ids in sorted(failing.items()):
        removed = rows.join(ids, "row", "left_semi").withColumn("failed", F.concat("failed", F.lit(letter)))
        rows = stored(rows.join(ids, "row", "left_anti").unionByName(removed), "split-documents")
    return rows


def survivor_counts(rows: DataFrame, filters: str) -> DataFrame:
    """How many documents of each ``part`` survive each set of filters: ``part`` and ``left``.

    ``rows`` has ``failed``, ``part``, ``good`` and ``toxic``. ``left`` maps every set, named by its
    letters in alphabetical order, to the numbers of ``kept``, ``good`` and ``toxic`` documents.
    """
    sets = ["".join(letters) for size in range(len(filters) + 1) for letters in combinations(filters, size)]
    counts = rows.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("kept"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    survives = lambda passed: F.translate("failed", passed, "") == F.col("failed")
    number = lambda passed, measure: F.coalesce(F.sum(F.when(survives(passed), F.col(measure))), F.lit(0)).alias(measure)
    entries = [x for passed in sets for x in (F.lit(passed), F.struct(*(number(passed, m) for m in ("kept", "good", "toxic"))))]
    return counts.groupBy("part").agg(F.create_map(*entries).alias("left"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """The effect of each filter at each step of every order of the five filters, per part.

    Filters: A under 100 words, B under 80 percent distinct words, C over 10 percent capital
    letters A-Z, D any of the signs ``#$%&*|``, E a text equal to that of a smaller id.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of several labels for one id any 1 counts.

    Returns ``part`` (null as empty text), ``filter_order``, ``step``, and documents that are
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the filter but were gone),
    ``unique_fails`` (fail this filter alone), ``good_lost`` and ``toxic_lost`` (labelled and
    removed here), and ``shapley`` (removed by this filter, summed over all orders). A null
    text is empty. Repeated rows count each; a null id has no label and is nobody's copy.
    Without documents there is no part and no row.
    """
    rows, failing = failing_ids(docs, id_col, text_col, part_col)
    labelled = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    filters = sorted(failing)
    left = survivor_counts(failed_sets(rows.join(labelled, "doc_id", "left"), failing), "".join(filters))

    named = lambda letters: "".join(sorted(letters))
    steps = [("".join(o), i + 1, named(o[:i]), named(o[: i + 1]), o[i], named(set(filters) - {o[i]})) for o in permutations(filters) for i in range(len(filters))]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before string, after string, filter string, others string")
    at = lambda name, measure: F.col("left")[F.col(name)][measure]
    gone = lambda measure: at("before", measure) - at("after", measure)
    fails = F.col("left")[""]["kept"] - at("filter", "kept")
    return (
        left.select("part", "left", F.explode(F.map_keys("left")).alias("before"))
        .join(F.broadcast(orders), "before")
        .select(
            "part",
            "filter_order",
            "step",
            "filter",
            at("after", "kept").alias("kept"),
            gone("kept").alias("removed"),
            (fails - gone("kept")).alias("redundant"),
            (at("others", "kept") - F.col("left")["".join(filters)]["kept"]).alias("unique_fails"),
            gone("good").alias("good_lost"),
            gone("toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
        .drop("filter")
    )
