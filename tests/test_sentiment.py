"""Tone of comments: planted kind and hostile ones are told apart, also by words that are no seeds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators.sentiment import toned_terms
from quarry.plans.audience import comment_sentiment, run_comment_sentiment


def test_negated_terms(spark):
    row = spark.range(1).select(toned_terms(F.lit("It's not a GOOD map, don’t watch. Fine")).alias("t")).first()
    assert [(t["term"], t["sign"]) for t in row["t"]] == [("it", 1), ("a", -1), ("good", -1), ("map", 1), ("watch", -1), ("fine", 1)]


def test_planted_comments_are_told_apart(spark):
    """Coined words that only meet seeds, or other coined words, carry the tone on."""
    draw = random.Random(3)
    plain = ["map", "river", "train", "king", "ocean", "story", "money", "city", "plane", "island"]
    around = lambda *said: " ".join([*draw.choices(plain, k=3), *said, *draw.choices(plain, k=3)])
    said = {  # made-up comments; "zorbly" and "grelly" are kind words, "mubbish" and "quandle" hostile ones
        "learn": [around("great", "zorbly") for _ in range(30)] + [around("terrible", "mubbish") for _ in range(30)]
        + [around("zorbly", "grelly") for _ in range(30)] + [around("mubbish", "quandle") for _ in range(30)]
        + [around() for _ in range(300)],
        "kind": [around("zorbly"), around("grelly"), "really grelly"],
        "hostile": [around("mubbish"), around("quandle"), "so quandle"],
        "denied": [around("not", "zorbly"), "never great"],
        "plain": [around() for _ in range(20)] + ["", None],
    }
    rows = [(f"v-{c}", f"{c}{k}", text) for c, texts in said.items() for k, text in enumerate(texts)] + [("v-unknown", "x", "great")]
    comments = spark.createDataFrame(rows, "video_id string, comment_id string, comment string")
    videos = spark.createDataFrame([(f"v-{c}", c, c.upper()) for c in [*said, "silent"]], "video_id string, channel_id string, channel_title string")
    got = {r["channel_id"]: r for r in comment_sentiment(videos.withColumn("fetched_at", F.lit(1)), comments).collect()}
    assert set(got) == {*said, None}
    for channel, (n, up, down) in {"kind": (3, 3, 0), "hostile": (3, 0, 3), "denied": (2, 0, 2), "plain": (22, 0, 0), None: (1, 1, 0)}.items():
        assert (got[channel]["comment_count"], got[channel]["favourable_count"], got[channel]["hostile_count"]) == (n, up, down), got[channel]
    assert got["kind"]["sentiment"] > 0.2 > 0 > -0.2 > got["hostile"]["sentiment"]
    assert got["kind"]["channel_title"] == "KIND"


def test_every_comment_counts_once(spark, odd):
    rows = run_comment_sentiment(spark, odd).collect()
    assert all(-1 <= r["sentiment"] <= 1 for r in rows)
    assert all(r["favourable_count"] + r["hostile_count"] <= r["comment_count"] for r in rows)
    assert comment_sentiment(spark.createDataFrame([], "video_id string, fetched_at int, channel_id string, channel_title string"),
                             spark.createDataFrame([], "video_id string, comment_id string, comment string")).collect() == []
