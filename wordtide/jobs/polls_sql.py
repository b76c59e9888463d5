"""SQL equivalents of the poll jobs."""

from wordtide.jobs.common_sql import FIRST_SEEN_POSTS, build_new_posts_ctes, to_utc

POLL_MARKS = f"""
WITH {build_new_posts_ctes("listings")}
SELECT site, poll_id, max(post_id) AS max_id, mark_before, greatest(mark_before, max(post_id)) AS mark_after,
       count(DISTINCT post_id) FILTER (post_id > mark_before) AS n_new
FROM marked GROUP BY site, poll_id, mark_before"""

POLL_TURNOVER = """
WITH polls AS (
    SELECT site, poll_id, coalesce(list(DISTINCT post_id) FILTER (post_id > 0), []) AS ids
    FROM listings GROUP BY ALL),
compared AS (
    SELECT *, lag(poll_id) OVER w AS previous_poll_id, coalesce(lag(ids) OVER w, []) AS previous_ids
    FROM polls WINDOW w AS (PARTITION BY site ORDER BY poll_id))
SELECT site, poll_id, previous_poll_id, len(ids) AS n_posts,
       len(ids) - len(list_intersect(ids, previous_ids)) AS n_entered,
       len(previous_ids) - len(list_intersect(ids, previous_ids)) AS n_left,
       len(ids) > 0 AND len(previous_ids) > 0 AND NOT list_has_any(ids, previous_ids) AS overflow
FROM compared"""

SKIPPED_POSTS = f"""
WITH {FIRST_SEEN_POSTS},
polls AS (SELECT site, poll_id, max(post_id) AS max_id FROM listings GROUP BY ALL)
SELECT p.site, p.post_id, p.poll_id, p.title, max(max_id) AS mark, min(e.poll_id) AS blocked_since
FROM posts p JOIN polls e ON e.site = p.site AND e.poll_id < p.poll_id AND e.max_id > p.post_id
GROUP BY ALL"""

MARK_BLOCKERS = f"""
WITH {FIRST_SEEN_POSTS}
SELECT p.site, p.post_id, p.poll_id, p.title, count(*) AS n_skipped, max(s.post_id) AS highest_skipped,
       p.post_id = (SELECT max(post_id) FROM listings WHERE site = p.site) AS holds_mark
FROM posts p JOIN ({SKIPPED_POSTS}) s ON s.site = p.site AND s.mark = p.post_id
GROUP BY p.site, p.post_id, p.poll_id, p.title"""

POST_ID_GAPS = """
WITH ids AS (
    SELECT site, post_id, lead(post_id) OVER (PARTITION BY site ORDER BY post_id) AS next_id
    FROM listings WHERE post_id > 0)
SELECT site, post_id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - post_id - 1 AS n_missing
FROM ids WHERE next_id - post_id > 1"""

TITLE_HISTORY = """
WITH seen AS (
    SELECT site, post_id, poll_id, arg_min(title, line_no) AS title
    FROM listings WHERE post_id > 0 AND title IS NOT NULL GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY site, post_id ORDER BY poll_id)
              - row_number() OVER (PARTITION BY site, post_id, title ORDER BY poll_id) AS island
    FROM seen)
SELECT site, post_id, (row_number() OVER w)::INT AS version, title, min(poll_id) AS from_poll_id,
       lead(min(poll_id)) OVER w AS until_poll_id, count(*) AS n_polls
FROM islands GROUP BY site, post_id, title, island
WINDOW w AS (PARTITION BY site, post_id ORDER BY min(poll_id))"""

NEW_POSTS_STREAM = f"""
WITH {build_new_posts_ctes("listings")}
SELECT site, post_id, poll_id, {to_utc("fetched_at")} AS fetched_at, title FROM admitted
QUALIFY row_number() OVER (PARTITION BY site, post_id ORDER BY line_no) = 1"""

POST_CATALOG_STREAM = f"""
SELECT site, post_id, {to_utc("min(fetched_at)")} AS first_seen, {to_utc("max(fetched_at)")} AS last_seen,
       max(poll_id) AS last_poll_id,
       first(title ORDER BY poll_id DESC, line_no) FILTER (title IS NOT NULL) AS title
FROM listings WHERE post_id > 0 GROUP BY site, post_id"""
