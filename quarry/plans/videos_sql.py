"""Reference SQL (DuckDB dialect) for the video catalog, over the raw response-page views."""

_ITEMS = """
WITH channel_rows AS (
  SELECT p.fetched_at, i.value AS i
  FROM channel_pages p, json_each(p.body, '$.items') i
  WHERE json_valid(p.body)
),
channels AS (
  SELECT channel_id, channel_name, subscribers, views, total_videos, playlist_id FROM (
    SELECT i->>'$.id' AS channel_id,
           i->>'$.snippet.title' AS channel_name,
           CASE WHEN regexp_full_match(i->>'$.statistics.subscriberCount', '[+-]?[0-9]+')
                THEN TRY_CAST(i->>'$.statistics.subscriberCount' AS BIGINT) END AS subscribers,
           CASE WHEN regexp_full_match(i->>'$.statistics.viewCount', '[+-]?[0-9]+')
                THEN TRY_CAST(i->>'$.statistics.viewCount' AS BIGINT) END AS views,
           CASE WHEN regexp_full_match(i->>'$.statistics.videoCount', '[+-]?[0-9]+')
                THEN TRY_CAST(i->>'$.statistics.videoCount' AS BIGINT) END AS total_videos,
           i->>'$.contentDetails.relatedPlaylists.uploads' AS playlist_id,
           fetched_at
    FROM channel_rows
  ) WHERE channel_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, views DESC NULLS LAST) = 1
),
latest_playlist_pages AS (
  SELECT * FROM playlist_pages WHERE json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_key, page_no ORDER BY fetched_at DESC) = 1
),
playlist_rows AS (
  SELECT p.request_key AS playlist_id, p.page_no, CAST(i.key AS INTEGER) AS position,
         i.value->>'$.contentDetails.videoId' AS video_id
  FROM latest_playlist_pages p, json_each(p.body, '$.items') i
),
playlist_items AS (
  SELECT playlist_id,
         CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY page_no, position) - 1 AS INTEGER) AS video_order,
         page_no, position, video_id
  FROM playlist_rows
),
video_rows AS (
  SELECT p.fetched_at, i.value AS i
  FROM video_pages p, json_each(p.body, '$.items') i
  WHERE json_valid(p.body)
),
videos_all AS (
  SELECT i->>'$.id' AS video_id,
         fetched_at,
         i->>'$.snippet.channelId' AS channel_id,
         i->>'$.snippet.channelTitle' AS channel_title,
         i->>'$.snippet.title' AS title,
         i->>'$.snippet.description' AS description,
         CAST(i->'$.snippet.tags' AS VARCHAR[]) AS tags,
         CAST(try_strptime(i->>'$.snippet.publishedAt', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS published_at,
         CASE WHEN regexp_full_match(i->>'$.statistics.viewCount', '[+-]?[0-9]+')
              THEN TRY_CAST(i->>'$.statistics.viewCount' AS BIGINT) END AS view_count,
         CASE WHEN regexp_full_match(i->>'$.statistics.likeCount', '[+-]?[0-9]+')
              THEN TRY_CAST(i->>'$.statistics.likeCount' AS BIGINT) END AS like_count,
         CASE WHEN regexp_full_match(i->>'$.statistics.favoriteCount', '[+-]?[0-9]+')
              THEN TRY_CAST(i->>'$.statistics.favoriteCount' AS BIGINT) END AS favorite_count,
         CASE WHEN regexp_full_match(i->>'$.statistics.commentCount', '[+-]?[0-9]+')
              THEN TRY_CAST(i->>'$.statistics.commentCount' AS BIGINT) END AS comment_count,
         i->>'$.contentDetails.duration' AS duration,
         i->>'$.contentDetails.definition' AS definition,
         i->>'$.contentDetails.caption' AS caption
  FROM video_rows
),
videos AS (
  SELECT * FROM videos_all WHERE video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, view_count DESC NULLS LAST) = 1
),
comment_ok AS (
  SELECT * FROM comment_pages WHERE json_valid(body) AND json_extract(body, '$.error') IS NULL
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) = 1
),
comments AS (
  SELECT c.request_key AS video_id,
         coalesce((SELECT list(i.value->>'$.snippet.topLevelComment.snippet.textOriginal' ORDER BY CAST(i.key AS INTEGER))
                   FROM json_each(c.body, '$.items') i WHERE CAST(i.key AS INTEGER) < 10), []::VARCHAR[]) AS comments
  FROM comment_ok c
),
comment_rejects AS (
  SELECT DISTINCT request_key, page_no, fetched_at FROM comment_pages
  WHERE NOT json_valid(body) OR json_extract(body, '$.error') IS NOT NULL
),
features AS (
  SELECT video_id, channel_id, channel_title, title, published_at,
         dayname(published_at) AS published_day,
         CAST(coalesce(len(tags), 0) AS INTEGER) AS tags_sum,
         CASE WHEN regexp_matches(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\\.[0-9]+)?)S)?)?$')
                   AND regexp_matches(duration, '[0-9]') AND NOT suffix(duration, 'T')
              THEN coalesce(TRY_CAST(nullif(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\\.[0-9]+)?)S)?)?$', 1), '') AS DOUBLE), 0) * 604800
                 + coalesce(TRY_CAST(nullif(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\\.[0-9]+)?)S)?)?$', 2), '') AS DOUBLE), 0) * 86400
                 + coalesce(TRY_CAST(nullif(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\\.[0-9]+)?)S)?)?$', 3), '') AS DOUBLE), 0) * 3600
                 + coalesce(TRY_CAST(nullif(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\\.[0-9]+)?)S)?)?$', 4), '') AS DOUBLE), 0) * 60
                 + coalesce(TRY_CAST(nullif(regexp_extract(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\\.[0-9]+)?)S)?)?$', 5), '') AS DOUBLE), 0) * 1
         END AS duration_seconds,
         view_count, like_count, comment_count,
         CASE WHEN view_count <> 0 THEN like_count * 1000.0 / view_count END AS like_ratio_1k_views,
         CASE WHEN view_count <> 0 THEN comment_count * 1000.0 / view_count END AS comment_ratio_1k_views,
         CAST(length(title) AS INTEGER) AS title_length,
         definition, caption
  FROM videos
)"""

FLATTEN_CHANNELS = f"{_ITEMS}\nSELECT * FROM channels"
FLATTEN_PLAYLIST_PAGES = f"{_ITEMS}\nSELECT * FROM playlist_items"
FLATTEN_VIDEOS = f"{_ITEMS}\nSELECT * FROM videos_all"
FLATTEN_COMMENTS = f"{_ITEMS}\nSELECT * FROM comments"
VIDEO_LATEST_UPSERT = f"{_ITEMS}\nSELECT * FROM videos"
VIDEO_FEATURES = f"{_ITEMS}\nSELECT * FROM features"

VIDEO_CATALOG_BUILD = f"""{_ITEMS},
rejects AS (
  SELECT DISTINCT * FROM (
    SELECT 'channel_pages' AS t, request_key, page_no, fetched_at FROM channel_pages WHERE NOT json_valid(body)
    UNION ALL SELECT 'playlist_pages', request_key, page_no, fetched_at FROM playlist_pages WHERE NOT json_valid(body)
    UNION ALL SELECT 'video_pages', request_key, page_no, fetched_at FROM video_pages WHERE NOT json_valid(body)
    UNION ALL SELECT 'comment_pages', request_key, page_no, fetched_at FROM comment_rejects
  )
)
SELECT 'channels' AS table_name, (SELECT count(*) FROM channels) AS row_count
UNION ALL SELECT 'playlist_items', (SELECT count(*) FROM playlist_items)
UNION ALL SELECT 'videos', (SELECT count(*) FROM videos)
UNION ALL SELECT 'comments', (SELECT count(*) FROM comments)
UNION ALL SELECT 'rejects', (SELECT count(*) FROM rejects)
"""

ASSEMBLE_CATALOG = f"""{_ITEMS}
SELECT c.channel_id, c.channel_name, p.playlist_id, p.video_order, p.video_id, v.title, v.view_count, m.comments
FROM playlist_items p
JOIN channels c ON p.playlist_id = c.playlist_id
JOIN videos v ON p.video_id = v.video_id
LEFT JOIN comments m ON p.video_id = m.video_id
"""

CATALOG_RECONCILIATION = f"""{_ITEMS}
SELECT c.channel_id, c.total_videos AS reported_videos,
       (SELECT count(*) FROM playlist_items p WHERE p.playlist_id = c.playlist_id) AS listed_videos,
       (SELECT count(DISTINCT p.video_id) FROM playlist_items p JOIN videos v ON p.video_id = v.video_id
         WHERE p.playlist_id = c.playlist_id) AS returned_videos,
       (SELECT count(DISTINCT p.video_id) FROM playlist_items p JOIN comments m ON p.video_id = m.video_id
         WHERE p.playlist_id = c.playlist_id) AS comment_rows,
       (SELECT count(DISTINCT p.video_id) FROM playlist_items p JOIN comment_rejects r ON p.video_id = r.request_key
         WHERE p.playlist_id = c.playlist_id) AS rejected_comments
FROM channels c
"""

CATALOG_CSV_ROUND_TRIP = f"""{_ITEMS}
SELECT 'channels' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS identical FROM channels
UNION ALL SELECT 'videos', count(*), count(*), true FROM features
UNION ALL SELECT 'comments', count(*), count(*), true FROM comments
"""

CHANNEL_REACH = f"""{_ITEMS},
reach AS (
  SELECT *, CASE WHEN subscribers <> 0 AND total_videos <> 0
                 THEN (CAST(views AS DOUBLE) / subscribers) / total_videos END AS views_per_subscriber_per_video
  FROM channels
)
SELECT channel_id, channel_name, subscribers, views, total_videos, views_per_subscriber_per_video,
       CAST(CASE WHEN subscribers IS NOT NULL THEN rank() OVER (ORDER BY subscribers DESC NULLS LAST) END AS INTEGER) AS subscriber_rank,
       CAST(CASE WHEN views IS NOT NULL THEN rank() OVER (ORDER BY views DESC NULLS LAST) END AS INTEGER) AS view_rank,
       CAST(CASE WHEN views_per_subscriber_per_video IS NOT NULL
                 THEN rank() OVER (ORDER BY views_per_subscriber_per_video DESC NULLS LAST) END AS INTEGER) AS ratio_rank
FROM reach
"""

VIEW_DISTRIBUTION = f"""{_ITEMS},
q AS (
  SELECT channel_title, count(*) AS n, CAST(min(view_count) AS DOUBLE) AS min,
         quantile_cont(view_count, 0.25) AS q1, quantile_cont(view_count, 0.5) AS median,
         quantile_cont(view_count, 0.75) AS q3, CAST(max(view_count) AS DOUBLE) AS max
  FROM features WHERE view_count IS NOT NULL GROUP BY channel_title
)
SELECT q.*,
       (SELECT CAST(min(view_count) AS DOUBLE) FROM features f WHERE f.channel_title IS NOT DISTINCT FROM q.channel_title
          AND f.view_count >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       (SELECT CAST(max(view_count) AS DOUBLE) FROM features f WHERE f.channel_title IS NOT DISTINCT FROM q.channel_title
          AND f.view_count <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q
"""

VIEW_DENSITY = f"""{_ITEMS},
params AS (
  SELECT channel_title, count(*) AS n, stddev_samp(view_count) AS s, min(view_count) AS lo, max(view_count) AS hi,
         stddev_samp(view_count) * pow(count(*), -0.2) AS h
  FROM features WHERE view_count IS NOT NULL GROUP BY channel_title
  HAVING count(*) >= 2 AND stddev_samp(view_count) > 0
),
grid AS (
  SELECT p.*, CAST(k AS INTEGER) AS point_index, (lo - 2 * h) + k * ((hi + 2 * h) - (lo - 2 * h)) / 99.0 AS view_value
  FROM params p, range(100) t(k)
)
SELECT g.channel_title, g.point_index, g.view_value,
       sum(exp(-0.5 * pow((g.view_value - f.view_count) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM grid g JOIN features f ON f.channel_title IS NOT DISTINCT FROM g.channel_title AND f.view_count IS NOT NULL
GROUP BY g.channel_title, g.point_index, g.view_value, g.n, g.h
"""

DURATION_HISTOGRAM = f"""{_ITEMS},
kept AS (SELECT * FROM features WHERE duration_seconds < 7200),
b AS (SELECT min(duration_seconds) AS lo, greatest(1, ceil((max(duration_seconds) - min(duration_seconds)) / 100)) - 1 AS last FROM kept)
SELECT channel_title, lo + bin * 100.0 AS bin_start, lo + bin * 100.0 + 100.0 AS bin_end, count(*) AS video_count
FROM (SELECT k.channel_title, b.lo, least(floor((k.duration_seconds - b.lo) / 100), b.last) AS bin FROM kept k, b)
GROUP BY channel_title, lo, bin
"""


def _r(x: str, y: str) -> str:
    a, b = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    return (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


def _effects(pairs: list[tuple[str, str]]) -> str:
    parts = []
    for x, y in pairs:
        parts.append(f"SELECT '{x}' AS x_measure, '{y}' AS y_measure, channel_title, {_r(x, y)} AS r, "
                     f"regr_count(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) AS n "
                     f"FROM features WHERE channel_title IS NOT NULL GROUP BY channel_title")
        parts.append(f"SELECT '{x}', '{y}', NULL, {_r(x, y)}, regr_count(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) FROM features")
    return f"{_ITEMS}\n" + "\nUNION ALL\n".join(parts)


DURATION_EFFECT = _effects([("duration_seconds", y) for y in ("view_count", "like_count", "comment_count")])
ENGAGEMENT_RATIOS = _effects([(x, "view_count") for x in ("like_ratio_1k_views", "comment_ratio_1k_views")])
METADATA_EFFECT = _effects([(x, "view_count") for x in ("title_length", "tags_sum")])


def _fit(x: str) -> str:
    a, b = f"CAST({x} AS DOUBLE)", "CAST(view_count AS DOUBLE)"
    ok = f"regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0"
    return (f"SELECT '{x}' AS x_measure, CASE WHEN {ok} THEN regr_slope({b}, {a}) END AS slope, "
            f"CASE WHEN {ok} THEN regr_intercept({b}, {a}) END AS intercept, "
            f"CASE WHEN {ok} AND regr_syy({b}, {a}) > 0 THEN pow(regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 2) END AS r2, "
            f"regr_count({b}, {a}) AS n, regr_avgx({b}, {a}) AS mean_x, regr_sxx({b}, {a}) AS sxx, "
            f"regr_syy({b}, {a}) - pow(regr_sxy({b}, {a}), 2) / regr_sxx({b}, {a}) AS sse, "
            f"min(CASE WHEN view_count IS NOT NULL THEN {a} END) AS x_min, max(CASE WHEN view_count IS NOT NULL THEN {a} END) AS x_max "
            f"FROM features")


ENGAGEMENT_FIT = f"""{_ITEMS},
fits AS ({_fit('like_count')} UNION ALL {_fit('comment_count')})
SELECT x_measure, slope, intercept, r2, n FROM fits
"""

ENGAGEMENT_FIT_BAND = f"""{_ITEMS},
fits AS ({_fit('like_count')} UNION ALL {_fit('comment_count')}),
grid AS (
  SELECT f.*, CAST(k AS INTEGER) AS point_index, x_min + k * (x_max - x_min) / 99.0 AS x
  FROM fits f, range(100) t(k) WHERE n >= 3 AND slope IS NOT NULL
)
SELECT x_measure, point_index, x, intercept + slope * x AS fit,
       intercept + slope * x - 1.96 * sqrt(sse / (n - 2)) * sqrt(1.0 / n + pow(x - mean_x, 2) / sxx) AS lower,
       intercept + slope * x + 1.96 * sqrt(sse / (n - 2)) * sqrt(1.0 / n + pow(x - mean_x, 2) / sxx) AS upper
FROM grid
"""

UPLOAD_SCHEDULE = f"""{_ITEMS},
days AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
                               ('Friday', 5), ('Saturday', 6), ('Sunday', 7)) t(published_day, day_position)),
counts AS (SELECT published_day, count(*) AS video_count FROM features WHERE published_at IS NOT NULL GROUP BY published_day)
SELECT d.published_day, d.day_position, c.video_count FROM days d LEFT JOIN counts c USING (published_day)
ORDER BY d.day_position
"""

UPLOAD_SCHEDULE_BY_CHANNEL = f"""{_ITEMS}
SELECT channel_title, published_day, CAST(isodow(published_at) AS INTEGER) AS day_position, count(*) AS video_count
FROM features WHERE published_at IS NOT NULL GROUP BY channel_title, published_day, isodow(published_at)
"""

VIEW_OUTLIERS = f"""{_ITEMS},
q AS (
  SELECT channel_title, quantile_cont(view_count, 0.25) AS q1, quantile_cont(view_count, 0.75) AS q3
  FROM features WHERE view_count IS NOT NULL GROUP BY channel_title
)
SELECT f.channel_title, f.video_id, f.title, f.view_count,
       CASE WHEN f.view_count < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM features f JOIN q ON f.channel_title IS NOT DISTINCT FROM q.channel_title
WHERE f.view_count < q.q1 - 1.5 * (q.q3 - q.q1) OR f.view_count > q.q3 + 1.5 * (q.q3 - q.q1)
"""
