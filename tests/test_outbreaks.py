"""Waves against a plain loop over days, delays against SQL, and a planted delay."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from quarry.plans import outbreaks
from quarry.plans.outbreaks_sql import DEATH_DELAY
from quarry.sources import read_table
from quarry.sources.tables import DEATHS
from support import assert_same_rows, duck, rows_of_spark, rows_of_sql


def plain_waves(rows: list, least: int = 14) -> list[tuple]:
    cases, deaths, days = defaultdict(dict), defaultdict(dict), defaultdict(set)
    for r in {tuple(r) for r in rows if r["continent"] is not None}:
        r = dict(zip(DEATHS.fieldNames(), r))
        place, day = r["location"], r["date"].date()
        days[place].add(day)
        if r["new_cases"] is not None:
            cases[place][day] = cases[place].get(day, 0) + r["new_cases"]
        if r["new_deaths"] is not None and r["new_deaths"].strip("+-").isdecimal():
            deaths[place][day] = deaths[place].get(day, 0) + int(r["new_deaths"])
    found = []
    for place, known in days.items():
        first, last = min(known), max(known)
        every = [first + timedelta(k) for k in range((last - first).days + 1)]
        weekly = lambda d: sum(cases[place].get(d - timedelta(k), 0) for k in range(7))
        starts, run = [], []
        for d in [*every, None]:
            if d and weekly(d) > weekly(d - timedelta(7)):
                run.append(d)
            else:
                starts += run[:1] if len(run) >= least else []
                run = []
        for k, start in enumerate(starts):
            end = starts[k + 1] - timedelta(1) if k + 1 < len(starts) else last
            own = [d for d in every if start <= d <= end]
            peak = max(own, key=lambda d: (weekly(d), -d.toordinal()))
            sums = [sum(v) if (v := [t[place][d] for d in own if d in t[place]]) else None for t in (cases, deaths)]
            found.append((place, k + 1, start.isoformat(), peak.isoformat(), end.isoformat(), float(weekly(peak)), *sums))
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_waves_equal_a_plain_loop(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = read_table(spark, path, "deaths").collect()
    got = rows_of_spark(outbreaks.run_epidemic_waves(spark, path))
    assert got
    assert_same_rows(got, [tuple(float(f"{x:.9g}") if isinstance(x, float) else x for x in r) for r in plain_waves(rows)])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delays_equal_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(outbreaks.run_death_delay(spark, path)), rows_of_sql(duck(path), DEATH_DELAY))


def test_a_planted_delay_is_found(spark):
    """Made-up counts: deaths are a fiftieth of the cases of 14 days before; another place has no deaths at all."""
    draw, start = random.Random(5), datetime(2020, 3, 1)
    cases = [round(2000 + 1500 * math.sin(k / 30) + draw.randint(-300, 300)) for k in range(300)]
    rows = []
    for k, n in enumerate(cases):
        if k % 23 != 5:  # some days are missing
            late = str(cases[k - 14] // 50) if k >= 14 else None
            rows.append(("AAA", "Asia", "Aland", start + timedelta(k), 1e6, None, float(n), None, late, None, None))
            rows.append(("BBB", "Asia", "Bland", start + timedelta(k), 1e6, None, float(n), None, "0", None, None))
    table = spark.createDataFrame(rows, DEATHS)
    found = {r["location"]: r for r in outbreaks.death_delay(table).collect()}
    assert found["Aland"]["delay_days"] == 14 and found["Aland"]["correlation"] > 0.99
    assert tuple(found["Bland"]) == ("Bland", None, None, None)
