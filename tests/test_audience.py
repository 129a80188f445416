"""Channel history, growth, comments, words and grids against plain Python over whole tables."""

from __future__ import annotations

import json
from collections import Counter
from itertools import combinations

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from quarry.plans import audience, housing, movies, sales, videos
from quarry.sources import read_table
from quarry.sources import responses as R


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def bodies(spark, folder, table):
    """Rows of a table with their bodies as Python values; None where a body is malformed or an error."""
    for r in read_table(spark, folder, table).collect():
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            body = None
        yield r, body if isinstance(body, dict) and "error" not in body else None


def test_history_and_growth(spark, folder, tmp_path):
    want = {}
    bad = set()
    for r, body in bodies(spark, folder, "channel_history"):
        if body is None:
            bad.add((r.request_key, r.page_no, r.fetched_at))
        for i in (body or {}).get("items", []):
            counts = [i.get("statistics", {}).get(c) for c in ("viewCount", "subscriberCount", "videoCount")]
            row = [None if c is None else int(c) for c in counts] + [i["snippet"]["title"]]
            key = (i["id"], r.fetched_at)
            rank = lambda x: [(v is not None, v) for v in x]
            want[key] = max(want.get(key, row), row, key=rank)
    got = audience.run_channel_history_load(spark, folder, str(tmp_path)).collect()
    assert {(r.channel_id, r.fetched_at): [r.views, r.subscribers, r.total_videos, r.channel_name] for r in got} == want
    assert len(got) == len(want)
    rejects = spark.read.parquet(f"{tmp_path}/channel_history_rejects").collect()
    assert {(r.request_key, r.page_no, r.fetched_at) for r in rejects} == bad and all(r.reason for r in rejects)

    times = {}
    for channel, at in want:
        times.setdefault(channel, []).append(at)
    growth = {r.channel_id: r for r in audience.run_channel_growth(spark, folder).collect()}
    assert set(growth) == {c for c, t in times.items() if len(t) > 1}
    for c, r in growth.items():
        first, last = want[c, min(times[c])], want[c, max(times[c])]
        assert (r.first_views, r.last_views, r.channel_name) == (first[0], last[0], last[3])
        assert r.subscribers_gained == (None if None in (first[1], last[1]) else last[1] - first[1])


def test_comments_of_all_pages(spark, folder, tmp_path):
    want, good, last = {}, {}, {}
    for r, body in bodies(spark, folder, "comment_thread_pages"):
        last[r.request_key] = max(last.get(r.request_key, 0), r.page_no)
        if body is not None:
            at = (r.fetched_at, "nextPageToken" in body)
            good.setdefault(r.request_key, {})[r.page_no] = max(at, good.get(r.request_key, {}).get(r.page_no, at))
        for place, i in enumerate((body or {}).get("items", [])):
            said = i["snippet"]["topLevelComment"]["snippet"]
            seen = (r.fetched_at, r.page_no, place)
            row = (seen, said.get("textOriginal"), said.get("likeCount"), i["snippet"].get("totalReplyCount"))
            if i.get("id") is not None:
                want[r.request_key, i["id"]] = max(row, want.get((r.request_key, i["id"]), row), key=lambda x: x[0])
    got = audience.run_comment_threads(spark, folder, str(tmp_path)).collect()
    assert {(r.video_id, r.comment_id): (r.comment, r.like_count, r.reply_count) for r in got} == {k: v[1:] for k, v in want.items()}
    assert len(got) == len(want)
    broken = {
        v for v, n in last.items()
        if any(p not in good.get(v, {}) for p in range(n)) or good.get(v, {}).get(n, (None, False))[1]
    }
    assert {r.video_id for r in spark.read.parquet(f"{tmp_path}/broken_paging").collect()} == broken


def test_terms_of_a_channel_are_those_of_its_videos_alone(spark, folder):
    found = audience.run_channel_terms(spark, folder).cache()
    features = videos.run_video_features(spark, folder).cache()
    for (title,) in features.select("channel_title").distinct().orderBy("channel_title").limit(3).collect():
        own = F.col("channel_title").eqNullSafe(F.lit(title))
        got = found.filter(own & (F.col("source") == "title")).select("term", "term_count", "weight", "term_rank")
        assert sorted(got.collect()) == sorted(videos.title_terms(features.filter(own)).collect())


def test_grids_hold_every_point(spark, folder):
    found = audience.run_scatter_grids(spark, folder).collect()
    films = movies.run_clean_movies(spark, folder).select("budget", "gross").collect()
    features = videos.run_video_features(spark, folder).collect()
    points = {("budget", "gross"): [(None, *r) for r in films]}
    points |= {(x, y): [(r.channel_title, r[x], r[y]) for r in features] for x, y in audience.VIDEO_PLOTS}
    want = Counter()
    for (x, y), rows in points.items():
        rows = [r for r in rows if None not in r[1:]]
        low = [min((r[k] for r in rows), default=0) for k in (1, 2)]
        high = [max((r[k] for r in rows), default=0) for k in (1, 2)]
        for r in rows:
            cell = [0 if a == b else min(99, int(100.0 * (v - a) / (b - a))) for v, a, b in zip(r[1:], low, high)]
            want[x, y, r[0], *cell] += 1
    assert {tuple(r)[:5]: r.point_count for r in found} == want and len(found) == len(want)


def test_column_audit(spark, folder):
    found = {(r.step, r.column_name): r for r in movies.run_movie_column_audit(spark, folder).collect()}
    assert len(found) == 75
    for step, table in movies.cleaning_steps(read_table(spark, folder, "movies")):
        nulls = table.select([F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).first()
        for k, (name, kind) in enumerate(table.dtypes, 1):
            r = found[step, name]
            assert (r.position, r.data_type, r.null_count) == (k, kind, nulls[name])


def test_resales_follow_each_other(spark, folder):
    sold = {}
    for r in housing.run_clean_property_sales(spark, folder).collect():
        sold.setdefault(r.parcel_id, []).append((r.sale_date_converted, r.unique_id, r.sale_price))
    want = {}
    for rows in sold.values():
        rows.sort()
        want |= {b[1]: (a[1], (b[0] - a[0]).days, b[2] - a[2]) for a, b in zip(rows, rows[1:])}
    got = housing.run_resale_gains(spark, folder).collect()
    assert {r.unique_id: (r.previous_unique_id, r.days_held, r.price_change) for r in got} == want


def test_rules_of_bundles(spark, folder):
    orders = {}
    for r in sales.run_clean_sales(spark, folder).select("order_id", "product").collect():
        if r.order_id is not None and r.product is not None:
            orders.setdefault(r.order_id, set()).add(r.product)
    held = Counter(b for o in orders.values() for k in range(1, len(o) + 1) for b in combinations(sorted(o), k))
    n = len(orders)
    want = {}
    for bundle, count in held.items():
        if len(bundle) > 1 and count >= 2 and count * 10_000 >= n:
            for c in bundle:
                rest = tuple(p for p in bundle if p != c)
                want[rest, c] = (count, count / n, count / held[rest], count / held[rest] / (held[c,] / n))
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in sales.run_product_rules(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "request_key string, page_no int, fetched_at timestamp_ntz, body string")
    for job in (R.channel_history, R.comment_threads, R.broken_paging):
        assert job(pages).collect() == []
    assert audience.channel_growth(R.channel_history(pages)).collect() == []
    assert sales.product_rules(spark.createDataFrame([], "order_id string, product string")).collect() == []
