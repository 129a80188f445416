"""Purchase sequences against a plain enumeration of every customer's orders."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import product

from quarry.operators import sequences
from quarry.operators.sequences import frequent_runs
from quarry.plans import sales
from support import assert_same_rows, rows_of_spark


def plain_runs(owners: dict[str, list[set]], least: int) -> dict[tuple, int]:
    having = defaultdict(set)
    for owner, steps in owners.items():
        for start in range(len(steps)):
            for end in range(start + 2, len(steps) + 1):
                for run in product(*steps[start:end]):
                    having[run].add(owner)
    return {run: len(own) for run, own in having.items() if len(own) >= least}


def test_sequences_equal_an_enumeration(spark, sf0001, odd):
    for path in (sf0001, odd):
        orders = defaultdict(lambda: defaultdict(list))
        for r in sales.run_clean_sales(spark, path).collect():
            if r["order_id"] is not None and r["product"] is not None and r["purchase_address"] is not None:
                orders[r["purchase_address"]][r["order_id"]].append((r["order_date"], r["product"]))
        owners = {}
        for owner, own in orders.items():
            dated = [(min(d for d, _ in lines if d), k) for k, lines in own.items() if any(d for d, _ in lines)]
            owners[owner] = [{p for _, p in own[k]} for _, k in sorted(dated)]
        n = sum(len(steps) > 1 for steps in owners.values())
        want = [(run, count, float(f"{count / n:.9g}")) for run, count in plain_runs(owners, max(2, math.ceil(n / 10_000))).items()]
        assert_same_rows(rows_of_spark(sales.run_purchase_sequences(spark, path)), want)


def test_long_runs_with_several_items_a_step(spark):
    draw = random.Random(6)
    owners = {f"o{k}": [set(draw.sample("abc", draw.randint(1, 2))) for _ in range(draw.randint(1, 6))] for k in range(12)}  # made up
    rows = [(o, k, item) for o, steps in owners.items() for k, step in enumerate(steps) for item in step]
    steps = spark.createDataFrame(rows + rows[:5], "owner string, step long, item string")
    got = {tuple(r["items"]): r["owner_count"] for r in frequent_runs(steps, 3).collect()}
    assert got == plain_runs(owners, 3) and max(map(len, got)) > 2
    assert frequent_runs(steps.limit(0), 1).collect() == []


def test_places_of_runs_hold_numbers_only(spark, monkeypatch):
    """Places are as many as the steps in every round; with the items of their runs they would grow longer each time."""
    written, keep = [], sequences.cut_lineage
    monkeypatch.setattr(sequences, "cut_lineage", lambda df: written.append(df.schema) or keep(df))
    steps = spark.createDataFrame([(o, k, item) for o in range(3) for k, item in enumerate("abcab")], "owner long, step long, item string")
    assert max(len(r["items"]) for r in frequent_runs(steps, 3).collect()) == 5
    places = [schema for schema in written if "owner" in schema.names and "item" not in schema.names]
    assert len(places) > 4 and {f.dataType.simpleString() for schema in places for f in schema} == {"bigint"}
