"""Video catalog analyses agree with their SQL; terms agree with a plain Python count."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.terms import STOP_WORDS, approx_term_counts
from quarry.plans import videos, videos_sql
from quarry.sources import read_table
from support import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("video_catalog_build", videos.run_video_catalog_build, videos_sql.VIDEO_CATALOG_BUILD, False),
    ("flatten_channels", videos.run_flatten_channels, videos_sql.FLATTEN_CHANNELS, False),
    ("flatten_playlist_pages", videos.run_flatten_playlist_pages, videos_sql.FLATTEN_PLAYLIST_PAGES, False),
    ("flatten_videos", videos.run_flatten_videos, videos_sql.FLATTEN_VIDEOS, False),
    ("flatten_comments", videos.run_flatten_comments, videos_sql.FLATTEN_COMMENTS, False),
    ("video_latest_upsert", videos.run_video_latest_upsert, videos_sql.VIDEO_LATEST_UPSERT, False),
    ("assemble_catalog", videos.run_assemble_catalog, videos_sql.ASSEMBLE_CATALOG, False),
    ("catalog_reconciliation", videos.run_catalog_reconciliation, videos_sql.CATALOG_RECONCILIATION, False),
    ("catalog_csv_round_trip", videos.run_catalog_csv_round_trip, videos_sql.CATALOG_CSV_ROUND_TRIP, False),
    ("video_features", videos.run_video_features, videos_sql.VIDEO_FEATURES, False),
    ("channel_reach", videos.run_channel_reach, videos_sql.CHANNEL_REACH, False),
    ("view_distribution", videos.run_view_distribution, videos_sql.VIEW_DISTRIBUTION, False),
    ("view_density", videos.run_view_density, videos_sql.VIEW_DENSITY, False),
    ("duration_histogram", videos.run_duration_histogram, videos_sql.DURATION_HISTOGRAM, False),
    ("duration_effect", videos.run_duration_effect, videos_sql.DURATION_EFFECT, False),
    ("engagement_fit", videos.run_engagement_fit, videos_sql.ENGAGEMENT_FIT, False),
    ("engagement_fit_band", videos.run_engagement_fit_band, videos_sql.ENGAGEMENT_FIT_BAND, False),
    ("engagement_ratios", videos.run_engagement_ratios, videos_sql.ENGAGEMENT_RATIOS, False),
    ("metadata_effect", videos.run_metadata_effect, videos_sql.METADATA_EFFECT, False),
    ("upload_schedule", videos.run_upload_schedule, videos_sql.UPLOAD_SCHEDULE, True),
    ("upload_schedule_by_channel", videos.run_upload_schedule_by_channel, videos_sql.UPLOAD_SCHEDULE_BY_CHANNEL, False),
    ("view_outliers", videos.run_view_outliers, videos_sql.VIEW_OUTLIERS, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, ordered, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = rows_of_spark(job(spark, data_dir), digits=7)
    want = rows_of_sql(duck(data_dir), sql, digits=7)
    assert_same_rows(got, want, ordered=ordered)


def _python_terms(texts, stop_words=STOP_WORDS, top=200):
    stop_lower = {w.lower() for w in stop_words}
    counts = Counter()
    for text in texts:
        for word in (text or "").split():
            if word in stop_words:
                continue
            for term in re.findall(r"\w[\w']*", word.lower()):
                term = re.sub(r"'s$", "", term)
                if term and not term.isdigit() and term not in stop_lower:
                    counts[term] += 1
    folded = Counter()
    for term, n in counts.items():
        if term.endswith("s") and not term.endswith("ss") and len(term) > 1 and term[:-1] in counts:
            folded[term[:-1]] += n
        else:
            folded[term] += n
    ranked = sorted(folded.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
    return [(t, n, n / ranked[0][1], i + 1) for i, (t, n) in enumerate(ranked)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_and_comment_terms_match_python(spark, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    titles = [r[0] for r in videos.run_video_features(spark, data_dir).select("title").collect()]
    got = [tuple(r) for r in videos.run_title_terms(spark, data_dir).collect()]
    want = _python_terms(titles)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    comments = videos.run_flatten_comments(spark, data_dir).select(F.explode("comments")).collect()
    got = [tuple(r) for r in videos.run_comment_terms(spark, data_dir).collect()]
    assert [g[:2] for g in got] == [w[:2] for w in _python_terms([r[0] for r in comments])]


def test_title_tokens_keep_case_sensitive_words(spark):
    df = spark.createDataFrame([("v1", "The the war war"), ("v2", None)], "video_id string, title string")
    got = dict(videos.title_tokens(df).collect())
    assert got == {"v1": ["The", "war", "war"], "v2": []}


def test_approx_quartiles_within_rank_error(spark, sf001):
    feats = videos.run_video_features(spark, sf001)
    exact = {r[0]: r for r in videos.view_distribution(feats).collect()}
    values = {}
    for title, v in feats.select("channel_title", "view_count").collect():
        if title is not None and v is not None:
            values.setdefault(title, []).append(float(v))
    for row in videos.view_distribution_approx(feats).collect():
        vs = sorted(values[row.channel_title])
        n = len(vs)
        assert (row.n, row.min, row.max) == (exact[row.channel_title].n, vs[0], vs[-1])
        assert row.min <= row.q1 <= row.median <= row.q3 <= row.max
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_duration_bins_share_origin_and_close_last_bin(spark):
    df = spark.createDataFrame([("a", 30.0), ("a", 129.0), ("b", 130.0), ("b", 250.0)], "channel_title string, duration_seconds double")
    got = sorted(tuple(r) for r in videos.duration_histogram(df).collect())
    assert got == [("a", 30.0, 130.0, 2), ("b", 130.0, 230.0, 1), ("b", 230.0, 330.0, 1)]


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    fetched = videos.flatten_videos(read_table(spark, sf001, "video_pages"))
    empty = spark.createDataFrame([], fetched.schema)
    once = videos.upsert_videos(empty, fetched)
    twice = videos.upsert_videos(once, fetched)
    halves = fetched.randomSplit([0.5, 0.5], seed=7)
    split = videos.upsert_videos(videos.upsert_videos(empty, halves[1]), halves[0])
    rows = sorted(rows_of_spark(once))
    assert rows == sorted(rows_of_spark(twice)) == sorted(rows_of_spark(split))


def _check_bounds(approx, exact: dict, bound: float, top: int) -> None:
    assert len(approx) <= top
    for row in approx:
        assert exact.get(row.term, 0) <= row.term_count <= exact.get(row.term, 0) + bound
    least = sorted(exact.values(), reverse=True)[:top][-1] if len(exact) >= top else 0
    assert {term for term, n in exact.items() if n > least + bound} <= {r.term for r in approx}


@pytest.mark.parametrize("tracked", [10_000, 30])
def test_approx_comment_terms_bounds(spark, sf001, tracked):
    comments = videos.run_flatten_comments(spark, sf001)
    occurrences = videos.term_occurrences(videos.comment_words(comments), "comment_words")
    exact = dict(videos.term_counts(occurrences).collect())
    top = min(200, tracked)
    approx = videos.top_terms(approx_term_counts(occurrences, top, tracked), top).collect()
    _check_bounds(approx, exact, 3.5 / tracked * sum(exact.values()) if tracked < len(exact) else 0, top)


def test_approx_terms_of_more_than_the_sketch_holds(spark):
    """60,000 made-up terms; some plurals are frequent while their singulars occur once or never."""
    rare = spark.range(60_000).select(F.concat(F.lit("w"), F.col("id")).alias("term"))
    often = spark.range(400_000).select(F.concat(F.lit("top"), F.floor(F.sqrt(F.col("id") % 900)), F.lit("s")).alias("term"))
    once = spark.createDataFrame([(f"top{k}",) for k in range(0, 30, 2)], "term string")
    occurrences = rare.unionByName(often).unionByName(once).repartition(7)
    exact = dict(videos.term_counts(occurrences).collect())
    approx = approx_term_counts(occurrences, top=20, tracked=2_000)
    assert not re.search("Python|Pandas|Arrow", approx._jdf.queryExecution().executedPlan().toString())
    _check_bounds(approx.collect(), exact, 3.5 / 2_000 * sum(exact.values()), 20)
