"""Relations between publishers and between titles.

``publisher_components`` finds families of publishers linked by a shared
title. It never builds publisher pairs: each publisher of a title is linked to
the title's smallest one, and the components of those links are the families.

``near_duplicate_titles`` finds title pairs one edit apart without comparing
all pairs: one edit leaves a half of the name as it is, so names meet by their
halves, and there by the one-character deletions of the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.text import fold
from salescope.operators.components import connected_components


def publisher_title_edges(typed: DataFrame) -> DataFrame:
    """Distinct (publisher, name) pairs with both present."""
    return (
        typed.where(F.col("publisher").isNotNull() & F.col("name").isNotNull())
        .select("publisher", "name")
        .distinct()
    )


def publisher_components(typed: DataFrame) -> DataFrame:
    """Per publisher: the smallest publisher of its family (``component``) and the family ``size``."""
    pairs = publisher_title_edges(typed)
    # One link to a title's smallest publisher joins all of them, without any pairs.
    leaders = pairs.groupBy("name").agg(F.min("publisher").alias("leader"))
    families = connected_components(pairs.join(leaders, "name"), "publisher", "leader").withColumnRenamed("node", "publisher")
    publishers = typed.where(F.col("publisher").isNotNull()).select("publisher").distinct()
    labels = publishers.join(families, "publisher", "left").select("publisher", F.coalesce("component", "publisher").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("publisher", "component", "size")


def deletion_variants(c: str) -> F.Column:
    """Position and hash of every text obtained by deleting one character of ``c``."""
    return F.expr(
        f"transform(sequence(1, char_length(`{c}`)), "
        f"i -> named_struct('pos', i, 'key', xxhash64(concat(substring(`{c}`, 1, i - 1), substring(`{c}`, i + 1)))))"
    )


#: Titles with the same half are compared directly up to this number, and by their deletions beyond it.
FEW = 100


def shared_halves(c: str) -> F.Column:
    """Hashes of the starts and ends of ``c`` of which one is shared with any text one character edit away.

    Start and end have equal length and do not overlap, so an edit changes only one of them.
    Texts of similar length are cut alike; where that changes, the longer text is cut in both ways.
    """
    sizes = F.expr(f"array_distinct(transform(array(char_length(`{c}`), char_length(`{c}`) - 1), n -> greatest(n, 0) div 4 * 2))")
    ends = lambda n: F.array(F.hash(F.lit("start"), F.left(F.col(c), n.cast("int"))), F.hash(F.lit("end"), F.right(F.col(c), n.cast("int"))))
    return F.flatten(F.transform(sizes, ends))


def near_duplicate_titles(typed: DataFrame) -> DataFrame:
    """Per publisher, pairs of distinct folded titles exactly one character edit apart.

    Titles meet by their halves. Where many share one, two titles one replacement apart
    lose the same character position to the same text; one insertion apart, the shorter
    equals a deletion of the longer. ``levenshtein`` then checks each candidate.
    """
    names = (
        typed.where(F.col("publisher").isNotNull() & F.col("name").isNotNull())
        .select("publisher", fold("name").alias("folded"))
        .distinct()
    )
    # Neighbours that look alike take less room on their way to the tasks.
    dealt = names.sortWithinPartitions("publisher", "folded").select("publisher", "folded", F.explode(shared_halves("folded")).alias("half"))
    dealt = dealt.withColumn("half", F.hash("publisher", "half"))
    sharing = dealt.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("half"))).where("n > 1")
    # Position 0 stands for the whole title. All rows of a half are in one task already.
    placed = sharing.withColumn("pos", F.explode(F.expr(f"if(n <= {FEW}, array(0), sequence(0, char_length(folded)))")))
    left = F.expr(
        f"if(n <= {FEW}, 0L, xxhash64(if(pos = 0, folded, concat(substring(folded, 1, pos - 1), substring(folded, pos + 1)))))"
    )
    met = placed.groupBy("half", "publisher", left.alias("left")).agg(F.collect_list(F.struct("folded", "pos")).alias("titles")).where(F.size("titles") > 1)
    pairs = F.expr(
        "flatten(transform(titles, a -> transform("
        "filter(titles, b -> a.folded < b.folded and (a.pos = b.pos or a.pos = 0 or b.pos = 0) and levenshtein(a.folded, b.folded, 1) = 1), "
        "b -> named_struct('name_a', a.folded, 'name_b', b.folded))))"
    )
    return met.select("publisher", F.inline(pairs)).distinct()


# Whether name_a and name_b are one character edit apart: equal lengths differing in one position, or the
# longer minus one character equal to the shorter.
ONE_EDIT_SQL = """((length(name_a) = length(name_b)
   AND len(list_filter(range(1, length(name_a) + 1), lambda i: substring(name_a, i, 1) <> substring(name_b, i, 1))) = 1)
  OR (length(name_a) = length(name_b) + 1
   AND len(list_filter(range(1, length(name_a) + 1), lambda i: substring(name_a, 1, i - 1) || substring(name_a, i + 1) = name_b)) > 0)
  OR (length(name_b) = length(name_a) + 1
   AND len(list_filter(range(1, length(name_b) + 1), lambda i: substring(name_b, 1, i - 1) || substring(name_b, i + 1) = name_a)) > 0))"""

# Per publisher, every pair of distinct folded names one character edit apart, stated directly.
NEAR_DUPLICATE_TITLES_SQL = r"""WITH names AS (
  SELECT DISTINCT publisher, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS n
  FROM game_sales WHERE name IS NOT NULL AND publisher IS NOT NULL),
pairs AS (SELECT a.publisher, a.n AS name_a, b.n AS name_b FROM names a JOIN names b
  ON a.publisher = b.publisher AND a.n < b.n AND abs(length(a.n) - length(b.n)) <= 1)
SELECT publisher, name_a, name_b FROM pairs WHERE """ + ONE_EDIT_SQL

# Publisher families as a reachability closure over "released the same title" (for checking only:
# the closure lists every pair of a family, which the Spark plan never builds).
PUBLISHER_COMPONENTS_SQL = """WITH RECURSIVE pubs AS (
  SELECT DISTINCT publisher FROM game_sales WHERE publisher IS NOT NULL),
edges AS (SELECT DISTINCT name, publisher FROM game_sales WHERE name IS NOT NULL AND publisher IS NOT NULL),
links AS (SELECT DISTINCT a.publisher AS p, b.publisher AS q FROM edges a JOIN edges b ON a.name = b.name),
reach(p, q) AS (SELECT publisher, publisher FROM pubs UNION SELECT r.p, l.q FROM reach r JOIN links l ON r.q = l.p)
SELECT p AS publisher, min(q) AS component, count(*) AS size FROM reach GROUP BY p"""
