"""Reports find their release in the sheet despite one typing error, but never a sequel."""

from __future__ import annotations

from salescope.plans.matching import near_releases, similar_names


def test_only_one_name_one_edit_away_counts(spark):
    schema = "platform string, folded string"
    listed = [("a", n) for n in ("iron saga", "moon 2", "cat", "car", "x", "éclair")] + [("b", "lantern")]
    found = {
        "iron sagga": "iron saga",  # one character more
        "iron sga": "iron saga",  # one less
        "iron sagé": "iron saga",  # another one
        "eclair": "éclair",
        "": "x",
    }
    # A sequel, a number left out, two names as near, two edits, a name of another platform.
    missing = ["moon 3", "moon ", "cab", "iron sggaa", "lanterm"]
    unmatched = spark.createDataFrame([("a", n) for n in [*found, *missing]], schema)
    rows = near_releases(unmatched, spark.createDataFrame(listed, schema)).collect()
    assert {r.folded: r.sheet_name for r in rows} == found
    assert len(rows) == len(found)


def test_only_names_that_share_a_half_with_a_release_are_compared(spark):
    schema = "platform string, folded string"
    listed = [("a", "iron saga"), ("a", "silver lake"), ("a", "iron door"), ("b", "iron saga"), ("a", "")]
    unmatched = spark.createDataFrame([("a", "iron sagga"), ("a", "iron sago")], schema)
    found = similar_names(spark.createDataFrame(listed, schema), unmatched).collect()
    assert sorted(map(tuple, found)) == [("a", "iron door"), ("a", "iron saga")]
