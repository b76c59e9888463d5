"""SQL equivalents of the trending jobs."""

from wordtide.jobs.common_sql import (
    MATCHING_TEXTS,
    TAG_OCCURRENCES,
    TRACKED_OCCURRENCES,
    epoch_to_timestamp,
    epoch_floor,
    floor_timestamp,
)
from wordtide.jobs.messages_sql import INGESTED_LINES


def _build_ranked_ctes(source: str, time_col: str, agg_expr: str = "count(*)") -> str:
    """Build CTEs that explode rows into sliding windows, aggregate by tag, and rank the tags as ``ranked``."""
    return f"""
copies AS (
    SELECT *, unnest(range(2, length_s + 2, 2)) AS ahead
    FROM (SELECT *, unnest([10, 60]) AS length_s FROM {source} WHERE {time_col} IS NOT NULL)),
counts AS (
    SELECT length_s, {epoch_to_timestamp(epoch_floor(time_col, 2) + " + ahead")} AS window_end, tag, {agg_expr} AS n
    FROM copies GROUP BY ALL HAVING n > 0),
ranked AS (
    SELECT *, row_number() OVER (w ORDER BY n DESC, tag) AS rank, count(*) OVER w AS n_tags
    FROM counts WINDOW w AS (PARTITION BY length_s, window_end))"""


_RANKED_BY_EVENT_TIME = f"{TAG_OCCURRENCES}, {_build_ranked_ctes('occurrences', 'ts')}"
_RANKED_BY_ARRIVAL_TIME = (
    f"{TAG_OCCURRENCES}, {_build_ranked_ctes('occurrences', 'received_at')}"
)
_TOP_TEN_QUERY = "SELECT length_s, window_end, rank::INT AS rank, tag, n, n_tags FROM ranked WHERE rank <= 10"
_MINUTE_LEADERBOARD_CTE = "board AS (SELECT window_end, rank::INT AS rank, tag, n FROM ranked WHERE length_s = 60 AND rank <= 10)"

TRENDING_HASHTAGS = f"WITH {_RANKED_BY_EVENT_TIME} {_TOP_TEN_QUERY}"

TRENDING_HASHTAGS_STREAM = f"WITH {TRACKED_OCCURRENCES}, {_build_ranked_ctes('tracked', 'received_at')} {_TOP_TEN_QUERY}"

TRENDING_EVENT_TIME_STREAM = f"""
WITH {TAG_OCCURRENCES},
on_time AS (FROM occurrences WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 60000000),
{_build_ranked_ctes("on_time", "ts")}, {_MINUTE_LEADERBOARD_CTE}
SELECT * FROM board"""

TRENDING_REPORT = f"""
WITH {_RANKED_BY_ARRIVAL_TIME},
ends AS (
    SELECT unnest(generate_series(
        {epoch_floor("min(received_at)", 2)} + 2, {epoch_floor("max(received_at)", 2)} + 2, 2)) AS second
    FROM tweets),
steps AS (SELECT unnest([10, 60]) AS length_s, {epoch_to_timestamp("second")} AS window_end FROM ends)
SELECT length_s, window_end, 0 AS line_no,
       'Popular topics in last ' || length_s || ' seconds (' || count(tag) || ' total):' AS line
FROM steps LEFT JOIN counts USING (length_s, window_end) GROUP BY length_s, window_end
UNION ALL
SELECT length_s, window_end, rank::INT, tag || ' (' || n || ' tweets)'
FROM steps JOIN ranked USING (length_s, window_end) WHERE rank <= 10"""

TRENDING_REPORT_STREAM = (
    f"WITH {INGESTED_LINES}, tweets AS (FROM messages) FROM ({TRENDING_REPORT})"
)

SLIDING_TAG_COUNTS = f"WITH {_RANKED_BY_EVENT_TIME} SELECT length_s, window_end, tag, n, rank FROM ranked"

WINDOW_TAG_TOTALS = f"""
WITH {_RANKED_BY_EVENT_TIME} SELECT length_s, window_end, count(*) AS n_tags FROM counts GROUP BY ALL"""

TRENDING_BY_AUTHORS = f"""
WITH {TAG_OCCURRENCES}, {_build_ranked_ctes("occurrences", "ts", "count(DISTINCT user_id)")}, {_MINUTE_LEADERBOARD_CTE}
SELECT window_end, rank, tag, n AS n_authors FROM board"""

WATCHLIST_TRENDS = f"""
WITH {TAG_OCCURRENCES}, {MATCHING_TEXTS},
counts AS (
    SELECT list_name, {floor_timestamp("ts", 60)} AS minute_start, tag, count(*) AS n
    FROM occurrences JOIN (SELECT DISTINCT list_name, text FROM matching_texts) USING (text)
    WHERE ts IS NOT NULL GROUP BY ALL)
SELECT list_name, minute_start,
       (row_number() OVER (PARTITION BY list_name, minute_start ORDER BY n DESC, tag))::INT AS rank, tag, n
FROM counts QUALIFY rank <= 10"""

LEADERBOARD_CHANGES = f"""
WITH {_RANKED_BY_EVENT_TIME}, {_MINUTE_LEADERBOARD_CTE}
SELECT window_end, tag, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement
FROM (SELECT window_end + INTERVAL 2 SECOND AS window_end, tag, rank AS old_rank FROM board)
FULL JOIN (SELECT window_end, tag, rank AS new_rank FROM board) USING (window_end, tag)
WHERE old_rank IS DISTINCT FROM new_rank"""

LEADERBOARD_STINTS = f"""
WITH {_RANKED_BY_EVENT_TIME}, {_MINUTE_LEADERBOARD_CTE},
entries AS (
    SELECT *, lag(window_end) OVER (PARTITION BY tag ORDER BY window_end)
              IS DISTINCT FROM window_end - INTERVAL 2 SECOND AS entered
    FROM board),
stays AS (
    SELECT *, max(window_end) FILTER (entered) OVER (PARTITION BY tag ORDER BY window_end) AS first_end
    FROM entries)
SELECT tag, first_end, max(window_end) AS last_end, count(*) AS n_windows, min(rank) AS best_rank,
       max(n) AS peak_n
FROM stays GROUP BY ALL"""

TAG_BURST_ALERTS_STREAM = f"""
WITH {_RANKED_BY_ARRIVAL_TIME},
bursting AS (
    SELECT tag, window_end, max(n) FILTER (length_s = 10) AS n_10, max(n) FILTER (length_s = 60) AS n_60
    FROM counts GROUP BY ALL HAVING n_10 >= 5 AND 2 * n_10 >= n_60)
SELECT * FROM bursting b
WHERE NOT EXISTS (FROM bursting p WHERE p.tag = b.tag AND p.window_end = b.window_end - INTERVAL 2 SECOND)"""
