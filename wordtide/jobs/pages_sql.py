"""Reference SQL queries for the page and feed jobs."""

from wordtide.jobs.common_sql import floor_timestamp, to_utc


def _parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]{{1,18}}') THEN TRY_CAST({text} AS BIGINT) END"


def _extract_subject_id(line: str) -> str:
    return _parse_integer(
        f"left(substr(string_split(string_split({line}, '>')[2], ';')[2], 4), -1)"
    )


def _extract_subject_title(line: str) -> str:
    return f"left(string_split({line}, '>')[3], -3)"


def _strip_bold_tags(line: str) -> str:
    return f"replace(replace({line}, '<strong>', ''), '</strong>', '')"


PARSED_PAGES = rf"""
polls AS (
    SELECT DISTINCT poll_id, site, fetched_at, status, html, layout
    FROM board_pages JOIN boards USING (site) WHERE layout IN ('subject', 'marker')),
lines AS (
    SELECT poll_id, site, fetched_at, layout, unnest(regexp_split_to_array(html, '\r?\n')) AS line,
           (generate_subscripts(regexp_split_to_array(html, '\r?\n'), 1) - 1)::INT AS line_no
    FROM polls WHERE status >= 200),
subjects AS (
    SELECT *, {_extract_subject_id("line")} AS post_id, {_extract_subject_title("line")} AS title FROM lines
    WHERE layout = 'subject' AND contains(line, 'td class="sbj"') AND NOT contains(line, '[공지]')),
markers AS (
    SELECT *, {_parse_integer("replace(string_split(line, '&')[2], 'mbsIdx=', '')")} AS post_id,
           lead(line_no, 1, 2147483647) OVER (PARTITION BY poll_id ORDER BY line_no) AS next_marker
    FROM lines WHERE layout = 'marker' AND contains(line, 'bullpen2&mbsIdx')),
subject_rows AS (
    SELECT poll_id, line_no, site, {to_utc("fetched_at")} AS fetched_at, post_id, title
    FROM subjects WHERE post_id IS NOT NULL AND title IS NOT NULL),
paired_rows AS (
    SELECT m.poll_id, t.line_no, m.site, {to_utc("m.fetched_at")} AS fetched_at, m.post_id,
           {_strip_bold_tags("t.line")} AS title
    FROM markers m JOIN lines t ON t.poll_id = m.poll_id AND t.line_no > m.line_no AND t.line_no < next_marker
    WHERE m.post_id <> 0 AND contains(t.line, '<strong>') AND NOT contains(t.line, 'a href')
    QUALIFY row_number() OVER (PARTITION BY m.poll_id, m.line_no ORDER BY t.line_no) = 1),
page_posts AS (FROM subject_rows UNION ALL FROM paired_rows),
bad_lines AS (
    SELECT poll_id FROM subjects WHERE post_id IS NULL OR title IS NULL
    UNION ALL SELECT poll_id FROM markers WHERE post_id IS NULL)"""

PARSED_FEED = f"""
routed AS (
    SELECT f.*, b.site, b.layout, substr(line, length(b.site) + 4) AS payload
    FROM feed_lines f LEFT JOIN boards b
    ON b.site = string_split(line, ':::')[1] AND contains(line, ':::') AND layout IN ('subject', 'marker')),
cut AS (
    SELECT *,
           if(layout = 'marker', {_parse_integer("string_split(line, ':::')[2]")}, {_extract_subject_id("payload")}) AS id,
           if(layout = 'marker', {_strip_bold_tags("string_split(line, ':::')[3]")},
              {_extract_subject_title("payload")}) AS text
    FROM routed),
feed AS (
    SELECT line_id, {to_utc("received_at")} AS received_at, site,
           CASE WHEN site IS NULL THEN 'unrouted' WHEN id IS NULL OR text IS NULL THEN 'rejected'
                ELSE 'ok' END AS outcome,
           if(outcome = 'ok', id, NULL) AS post_id, if(outcome = 'ok', text, NULL) AS title
    FROM cut)"""

SUBJECT_POSTS = f"WITH {PARSED_PAGES} SELECT * FROM subject_rows"

PAIRED_POSTS = f"WITH {PARSED_PAGES} SELECT * FROM paired_rows"

BOARD_POSTS = f"WITH {PARSED_PAGES} SELECT * FROM page_posts"

FEED_POSTS = f"WITH {PARSED_FEED} SELECT * FROM feed"

PAGE_PARSE_HEALTH = f"""
WITH {PARSED_PAGES},
yields AS (
    SELECT *, (SELECT count(*) FROM page_posts r WHERE r.poll_id = p.poll_id) AS posts,
           (SELECT count(*) FROM bad_lines r WHERE r.poll_id = p.poll_id) AS rejects
    FROM polls p)
SELECT site, {floor_timestamp("fetched_at", 3600)} AS hour_start, count(*) AS n_polls,
       count(*) FILTER (status IS NULL OR status < 200) AS n_failed,
       count(*) FILTER (status >= 400) AS n_errors,
       count(*) FILTER (status >= 200 AND posts = 0) AS n_empty,
       sum(posts)::BIGINT AS n_posts, sum(rejects)::BIGINT AS n_rejected
FROM yields GROUP BY ALL"""

POLL_OUTAGES = f"""
WITH polls AS (
    SELECT DISTINCT site, poll_id, {to_utc("fetched_at")} AS fetched,
           coalesce(status BETWEEN 200 AND 299 AND html <> '', false) AS good
    FROM board_pages),
gaps AS (
    SELECT site, poll_id AS last_poll_id, fetched AS gap_start,
           lead(fetched) OVER (PARTITION BY site ORDER BY fetched, poll_id) AS gap_end
    FROM polls WHERE good)
SELECT *, (SELECT count(*) FROM polls p
           WHERE p.site = g.site AND p.fetched > gap_start AND p.fetched < gap_end) AS n_bad
FROM gaps g WHERE gap_end - gap_start > INTERVAL 42 SECOND"""
