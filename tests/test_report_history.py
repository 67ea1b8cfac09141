"""The feed as it was known at a time, and releases that stop reporting."""

from __future__ import annotations

import datetime as dt
import random

from salescope.plans import feed
from salescope.sources.tables import REPORT_SCHEMA

UTC = dt.timezone.utc


def report(i, name, week, arrived, units=1.0, region="EU"):
    return (i, name, "AB", region, week, units, None, arrived.replace(tzinfo=UTC))


def random_reports(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        week = dt.date(2001, 1, 1) + dt.timedelta(weeks=rng.randrange(0, 150))
        arrived = dt.datetime.combine(week, dt.time()) + dt.timedelta(days=rng.choice([8, 9, 30, 400]), hours=rng.randrange(24))
        rows.append(report(i, rng.choice("abcde"), week, arrived, rng.choice([None, 0.5, -1.0, 2.0]), rng.choice(["EU", "eu ", "JP", None])))
    midnight = dt.datetime(2003, 1, 1)
    return [*rows, report(n, "a", dt.date(2002, 12, 16), midnight, 3.0), report(n + 1, "a", dt.date(2002, 12, 16), midnight, 4.0), rows[3], rows[3]]


def test_each_new_year_equals_the_current_reports_of_what_had_arrived(spark):
    rows = random_reports(3)
    reports = spark.createDataFrame(rows, REPORT_SCHEMA)
    last = max(r[-1] for r in rows)
    last_year = last.year + (last > dt.datetime(last.year, 1, 1, tzinfo=UTC))
    found = {tuple(r)[:3]: (r.reports, r.units) for r in feed.reports_as_of(feed.report_history(reports), last_year).collect()}
    expected = {}
    for year in range(2001, last_year + 1):
        known = [r for r in rows if r[-1] <= dt.datetime(year, 1, 1, tzinfo=UTC)]
        for r in feed.current_reports(spark.createDataFrame(known, REPORT_SCHEMA)).collect() if known else []:
            expected.setdefault((dt.date(year, 1, 1), r.platform, dt.date(r.week_start.year, 1, 1)), []).append(r.units)
    total = lambda units: sum(u for u in units if u is not None) if any(u is not None for u in units) else None
    assert found == {key: (len(units), total(units)) for key, units in expected.items()}
