"""DuckDB reference queries for the forum jobs."""

from wordtide.jobs.common_sql import (
    FIRST_SEEN_POSTS,
    TAG_OCCURRENCES,
    build_new_posts_ctes,
    epoch_to_timestamp,
    epoch_floor,
    build_keyword_ctes,
)
from wordtide.jobs.pages_sql import PARSED_FEED, PARSED_PAGES

_DOCUMENT_COLUMNS = """
strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%g+0000') AS stamp,
json_object('@timestamp', stamp, 'word', word, 'number', post_id::VARCHAR)::VARCHAR AS doc"""

FORUM_KEYWORDS_FROM_PAGES = f"""
WITH {PARSED_PAGES}, {build_new_posts_ctes("page_posts")}, {build_keyword_ctes("admitted")}
SELECT DISTINCT site, post_id, word, poll_id, {_DOCUMENT_COLUMNS} FROM keywords"""

# Model the replay by running the same query on pages with the new markers replaced by the old ones.
PAGE_REDESIGN_BACKFILL = f"""
WITH restored AS (
    SELECT * REPLACE (
        replace(replace(html, 'td class="topic"', 'td class="sbj"'), 'bullpen2&post', 'bullpen2&mbsIdx') AS html)
    FROM board_pages),
runs AS (
    SELECT *, false AS recovered FROM ({FORUM_KEYWORDS_FROM_PAGES})
    UNION ALL SELECT *, true FROM (WITH board_pages AS (FROM restored) FROM ({FORUM_KEYWORDS_FROM_PAGES}))),
firsts AS (
    SELECT * EXCLUDE (stamp, doc), left(stamp, -5)::TIMESTAMP + INTERVAL 9 HOUR AS fetched_at FROM runs
    QUALIFY row_number() OVER (PARTITION BY site, post_id, word ORDER BY recovered) = 1)
SELECT site, post_id, word, recovered, poll_id, {_DOCUMENT_COLUMNS.replace("+0000", "+0900")} FROM firsts"""

FORUM_KEYWORDS_FEED_STREAM = f"""
WITH {PARSED_FEED},
batched AS (
    SELECT site, post_id, title, {epoch_floor("received_at", 3)} AS poll_id,
           {epoch_to_timestamp("poll_id + 3")} AS fetched_at
    FROM feed WHERE outcome = 'ok'),
{build_new_posts_ctes("batched")}, {build_keyword_ctes("admitted")}
SELECT DISTINCT site, post_id, word, {_DOCUMENT_COLUMNS} FROM keywords"""

CAPPED_FEED_KEYWORDS_STREAM = f"""
WITH RECURSIVE {PARSED_FEED},
shown AS (
    SELECT line_id, site, post_id, title, {epoch_floor("received_at", 3)} AS span FROM feed WHERE outcome = 'ok'),
{build_keyword_ctes("shown")},
spans AS MATERIALIZED (
    SELECT site, span, row_number() OVER (PARTITION BY site ORDER BY span) AS turn,
           list(struct_pack(post_id, word, verdict) ORDER BY line_id, pos) AS page
    FROM tokens GROUP BY site, span),
turns(site, turn, mark_before, mark) AS (
    SELECT DISTINCT site, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM spans
    UNION ALL
    SELECT s.site, s.turn, mark, greatest(mark, list_max([x.post_id FOR x IN page IF x.post_id > mark][:1000]))
    FROM turns t JOIN spans s ON s.site = t.site AND s.turn = t.turn + 1),
offered AS (
    SELECT site, span, unnest(offer, recursive := true), generate_subscripts(offer, 1) <= 1000 AS passed
    FROM (SELECT *, [x FOR x IN page IF x.post_id > mark_before] AS offer FROM spans JOIN turns USING (site, turn))),
account AS (
    SELECT site, post_id, word, bool_or(passed) AS indexed, {epoch_to_timestamp("min(span) FILTER (passed) + 3")} AS fetched_at
    FROM offered WHERE verdict = 'kept' GROUP BY ALL)
SELECT * REPLACE (if(indexed, doc, NULL) AS doc) FROM (SELECT site, post_id, word, indexed, {_DOCUMENT_COLUMNS} FROM account)"""

FORUM_KEYWORDS_RESUME = f"""
WITH {build_new_posts_ctes("listings")}, {build_keyword_ctes("admitted")}
SELECT DISTINCT site, post_id, word, poll_id FROM keywords k
WHERE NOT EXISTS (FROM saved_marks s WHERE s.site = k.site AND s.mark >= k.post_id)"""

CAPPED_FORUM_KEYWORDS = f"""
WITH RECURSIVE shown AS (SELECT DISTINCT * FROM listings WHERE post_id > 0), {build_keyword_ctes("shown")},
polls AS MATERIALIZED (
    SELECT site, poll_id, row_number() OVER (PARTITION BY site ORDER BY poll_id) AS turn,
           list(struct_pack(post_id, word, verdict) ORDER BY line_no, pos) AS page
    FROM tokens GROUP BY site, poll_id),
run AS (
    SELECT site, 0::BIGINT AS turn, poll_id, page[1:0] AS taken, 0::BIGINT AS mark FROM polls WHERE turn = 1
    UNION ALL
    SELECT site, turn, poll_id, taken, greatest(mark, list_max([t.post_id FOR t IN taken]))
    FROM (SELECT p.site, p.turn, p.poll_id, [t FOR t IN page IF t.post_id > r.mark][1:1000] AS taken, r.mark
          FROM run r JOIN polls p ON p.site = r.site AND p.turn = r.turn + 1))
SELECT DISTINCT site, t.post_id AS post_id, t.word AS word, poll_id
FROM (SELECT site, poll_id, unnest(taken) AS t FROM run) WHERE t.verdict = 'kept'"""

LOAD_LIMIT_LOSS = f"""
WITH {build_new_posts_ctes("listings")}, {build_keyword_ctes("admitted")},
free AS (SELECT DISTINCT site, post_id, word, poll_id FROM keywords)
SELECT site, count(free.poll_id) AS n_keywords, count(*) - count(capped.poll_id) AS n_lost,
       count(*) - count(free.poll_id) AS n_gained
FROM free FULL JOIN ({CAPPED_FORUM_KEYWORDS}) capped USING (site, post_id, word) GROUP BY site"""

FIRST_SEEN_WORDS_STREAM = f"""
WITH {build_keyword_ctes("listings")}
SELECT site, post_id, word, min(poll_id) AS poll_id FROM keywords WHERE post_id > 0 GROUP BY ALL"""

TITLE_TOKENS = f"""
WITH {FIRST_SEEN_POSTS}, {build_keyword_ctes("posts")}
SELECT site, post_id, pos, token, word, verdict FROM tokens"""

KEYWORD_FUNNEL = f"""
WITH single AS (SELECT DISTINCT * FROM listings), {build_new_posts_ctes("single")}, {build_keyword_ctes("admitted")}
SELECT site, n_rows, n_admitted, count(token) AS n_tokens,
       count(*) FILTER (verdict = 'blank') AS n_blank, count(*) FILTER (verdict = 'stop') AS n_stop,
       count(*) FILTER (verdict = 'kept')
           - count(DISTINCT (post_id, word)) FILTER (verdict = 'kept') AS n_repeats,
       count(DISTINCT (post_id, word)) FILTER (verdict = 'kept') AS n_keywords
FROM (SELECT site, count(*) AS n_rows, count(*) FILTER (post_id > mark_before) AS n_admitted
      FROM marked GROUP BY site)
LEFT JOIN (FROM tokens WHERE token <> '') USING (site)
GROUP BY site, n_rows, n_admitted"""

WEB_PAGE_KEYWORDS = f"""
WITH titled AS (SELECT page_id, url, regexp_extract(html, '(?s)<title>(.*?)</title>', 1) AS title FROM pages),
{build_keyword_ctes("titled")}
SELECT page_id, word, url, count(*) AS n FROM keywords GROUP BY ALL"""

AUDIT_LOG = f"""
WITH {build_new_posts_ctes("listings")}, {build_keyword_ctes("admitted")}, {TAG_OCCURRENCES}
SELECT DISTINCT 'keyword' AS kind, site, poll_id AS source_id,
       'Data transfer - word: ' || word || ', num: ' || post_id AS line
FROM keywords
UNION ALL
SELECT 'mark', site, poll_id, '-- Setting Max Number: ' || max(post_id) FROM admitted GROUP BY site, poll_id
UNION ALL
SELECT 'hashtag', NULL, tweet_id, 'Data transfer - word: ' || replace(tag, '#', '') || ', num: 0'
FROM occurrences"""
