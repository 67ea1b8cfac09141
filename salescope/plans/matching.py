"""The weekly feed with what the sheet and the platform lookup know of each release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.text import fold
from salescope.plans.feed import CURRENT_COLUMNS, CURRENT_REPORTS_CTE
from salescope.plans.network import ONE_EDIT_SQL, deletion_variants, shared_halves
from salescope.plans.quality import CLEAN_SALES_SHEET_SQL, commonest_values

SHEET_FACTS = ("genre", "publisher", "year")
PLATFORM_FACTS = ("maker", "kind")


def _with_edits(releases: DataFrame, column: str) -> DataFrame:
    """Every name by the hash of itself (position 0) and of itself without each character."""
    whole = F.array(F.struct(F.lit(0).alias("pos"), F.xxhash64(column).alias("key")))
    edits = F.when(F.char_length(column) > 0, F.concat(whole, deletion_variants(column))).otherwise(whole)
    return releases.select("platform", column, F.explode(edits).alias("e")).select("platform", column, F.col("e.pos").alias(f"{column}_pos"), "e.key")


def similar_names(listed: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Names in ``listed`` that share a half with a release in ``unmatched``, as all names one edit away do."""
    by_half = lambda names: names.select("platform", "folded", F.explode(shared_halves("folded")).alias("half"))
    return by_half(listed).join(by_half(unmatched), ["platform", "half"], "left_semi").select("platform", "folded").distinct()


def near_releases(unmatched: DataFrame, listed: DataFrame) -> DataFrame:
    """Releases with exactly one listed name on their platform that is one character edit away.

    Both sides hold distinct ``platform`` and ``folded``; the result adds ``sheet_name``. An edit
    that adds, removes or changes a digit leads to a sequel and doesn't count. Similar names meet
    by the hash of what is left without one character, so only likely pairs are compared.
    """
    similar = similar_names(listed, unmatched)
    ours, theirs = _with_edits(unmatched, "folded"), _with_edits(similar.withColumnRenamed("folded", "sheet_name"), "sheet_name")
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    return (
        ours.join(theirs, ["platform", "key"])
        .where("folded_pos = sheet_name_pos or folded_pos = 0 or sheet_name_pos = 0")
        .where((F.levenshtein("folded", "sheet_name", 1) == 1) & (digits("folded") == digits("sheet_name")))
        .groupBy("platform", "folded")
        .agg(F.min("sheet_name").alias("sheet_name"), F.max("sheet_name").alias("other"))
        .where("sheet_name = other")
        .drop("other")
    )


def enriched_reports(current: DataFrame, clean: DataFrame, platforms: DataFrame) -> DataFrame:
    """Current reports with genre, publisher and year of their release and maker and kind of its platform.

    A release is looked up in the repaired sheet by folded name and exact platform
    (``sheet_match`` is ``same``), else by the one name that a typing error may have led to
    (``near``), else it is ``none``. Where sheet rows disagree the commonest value counts. Both
    ``current`` and ``clean`` are read several times, so pass stored tables.
    """
    listed = clean.withColumn("folded", fold("name")).dropna(subset=["folded", "platform"])
    facts = commonest_values(listed, ["platform", "folded"], SHEET_FACTS)
    names = listed.select("platform", "folded").distinct()
    releases = current.select("platform", fold("name").alias("folded")).dropna().distinct()
    same = releases.join(names, ["platform", "folded"], "left_semi").select("*", F.col("folded").alias("sheet_name"), F.lit("same").alias("sheet_match"))
    near = near_releases(releases.join(names, ["platform", "folded"], "left_anti"), names).withColumn("sheet_match", F.lit("near"))
    matched = same.unionByName(near).join(facts.withColumnRenamed("folded", "sheet_name"), ["platform", "sheet_name"], "left").drop("sheet_name")
    makers = platforms.groupBy("platform").agg(F.min(F.struct(*PLATFORM_FACTS)).alias("p")).select("platform", "p.*")
    return (
        current.withColumn("folded", fold("name"))
        .join(matched, ["platform", "folded"], "left")
        .join(makers, "platform", "left")
        .select(*CURRENT_COLUMNS, F.coalesce("sheet_match", F.lit("none")).alias("sheet_match"), *SHEET_FACTS, *PLATFORM_FACTS)
    )


_FOLDED_SQL = r"lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))"
# Every unmatched release is compared with every name on its platform.
ENRICHED_REPORTS_SQL = (
    f"WITH {CURRENT_REPORTS_CTE},\nclean AS (SELECT *, {_FOLDED_SQL} AS folded FROM ({CLEAN_SALES_SHEET_SQL})),\n"
    f"""names AS (SELECT DISTINCT platform, folded FROM clean WHERE platform IS NOT NULL AND folded IS NOT NULL),
releases AS (SELECT DISTINCT platform, {_FOLDED_SQL} AS folded FROM current WHERE platform IS NOT NULL AND name IS NOT NULL),
pairs AS (SELECT r.platform, r.folded AS name_a, n.folded AS name_b FROM releases r ANTI JOIN names m ON r.platform = m.platform AND r.folded = m.folded
  JOIN names n ON r.platform = n.platform AND abs(length(r.folded) - length(n.folded)) <= 1),
matched AS (SELECT platform, folded, folded AS sheet_name, 'same' AS sheet_match FROM releases SEMI JOIN names USING (platform, folded)
  UNION ALL SELECT platform, name_a, min(name_b), 'near' FROM pairs WHERE {ONE_EDIT_SQL}
  AND regexp_replace(name_a, '[^0-9]', '', 'g') = regexp_replace(name_b, '[^0-9]', '', 'g') GROUP BY platform, name_a HAVING count(*) = 1)"""
    + "".join(
        f",\n{c}s AS (SELECT platform, folded, {c} AS value FROM clean WHERE {c} IS NOT NULL GROUP BY platform, folded, {c} "
        f"QUALIFY row_number() OVER (PARTITION BY platform, folded ORDER BY count(*) DESC, {c}) = 1)"
        for c in SHEET_FACTS
    )
    + f"\nSELECT {', '.join(f'c.{c}' for c in CURRENT_COLUMNS)}, COALESCE(m.sheet_match, 'none') AS sheet_match, "
    + ", ".join(f"{c}s.value AS {c}" for c in SHEET_FACTS)
    + ", p.maker, p.kind FROM current c LEFT JOIN matched m ON c.platform = m.platform AND "
    + _FOLDED_SQL.replace("name", "c.name")
    + " = m.folded"
    + "".join(f" LEFT JOIN {c}s ON m.platform = {c}s.platform AND m.sheet_name = {c}s.folded" for c in SHEET_FACTS)
    + " LEFT JOIN (SELECT DISTINCT platform, maker, kind FROM platform_info) p ON c.platform = p.platform"
)
