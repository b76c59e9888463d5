"""Reference SQL queries for the keyword analysis jobs."""

from wordtide.jobs.common_sql import (
    FIRST_SEEN_POSTS,
    POST_KEYWORDS,
    TAG_OCCURRENCES,
    WATCH_LISTS,
    build_new_posts_ctes,
    epoch_to_timestamp,
    epoch_floor,
    build_keyword_ctes,
    to_utc,
)

TRENDING_KEYWORDS_STREAM = f"""
WITH {build_new_posts_ctes("listings")},
timed AS (
    SELECT site, post_id, title, min(fetched_at) OVER (PARTITION BY site, post_id) AS seen FROM admitted),
{build_keyword_ctes("timed")},
counts AS (
    SELECT {epoch_to_timestamp(epoch_floor("seen", 60) + " + ahead")} AS window_end, word,
           count(DISTINCT (site, post_id)) AS n_posts
    FROM (SELECT *, unnest(range(60, 660, 60)) AS ahead FROM keywords) GROUP BY ALL)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY n_posts DESC, word))::INT AS rank,
       word, n_posts
FROM counts QUALIFY rank <= 10"""

EMERGING_KEYWORDS = f"""
WITH {POST_KEYWORDS},
counts AS (SELECT {epoch_floor("fetched_at", 600)} AS b, word, count(*) AS n FROM post_words GROUP BY ALL),
totals AS (SELECT {epoch_floor("fetched_at", 600)} AS b, count(*) AS total FROM posts GROUP BY ALL),
compared AS (
    SELECT {epoch_to_timestamp("b")} AS bucket_start, word, n, total,
           (SELECT coalesce(sum(p.n), 0)::BIGINT FROM counts p
            WHERE p.word = c.word AND p.b BETWEEN c.b - 3600 AND c.b - 600) AS base_n,
           (SELECT coalesce(sum(p.total), 0)::BIGINT FROM totals p
            WHERE p.b BETWEEN c.b - 3600 AND c.b - 600) AS base_total
    FROM counts c JOIN totals USING (b))
SELECT * FROM compared WHERE n >= 3 AND n * base_total >= 2 * base_n * total"""

BOARD_DISTINCTIVE_KEYWORDS = f"""
WITH {POST_KEYWORDS},
counts AS (
    SELECT site, word, count(*) AS n_posts, count(*) OVER (PARTITION BY word) AS n_sites
    FROM post_words GROUP BY site, word),
scored AS (SELECT *, n_posts * ln((SELECT count(DISTINCT site) FROM counts) / n_sites) AS score FROM counts)
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY round(score, 6) DESC, word))::INT AS rank,
       word, n_posts, n_sites, score
FROM scored QUALIFY rank <= 10"""

KEYWORD_PHRASES = f"""
WITH {POST_KEYWORDS},
counts AS (SELECT word, count(*) AS n FROM post_words GROUP BY word),
phrases AS (
    SELECT a.word AS first_word, b.word AS second_word, count(DISTINCT (a.site, a.post_id)) AS n_posts
    FROM keywords a JOIN keywords b ON a.site = b.site AND a.post_id = b.post_id AND a.pos + 1 = b.pos
    WHERE a.word <> b.word GROUP BY ALL HAVING n_posts >= 2)
SELECT p.*, n_posts * (SELECT count(DISTINCT (site, post_id)) FROM post_words) / (a.n * b.n) AS lift
FROM phrases p JOIN counts a ON a.word = first_word JOIN counts b ON b.word = second_word"""

KEYWORD_CENTRALITY = f"""
WITH RECURSIVE {POST_KEYWORDS},
links AS MATERIALIZED (
    SELECT a.word, b.word AS neighbour, count(*) AS weight
    FROM post_words a JOIN post_words b USING (site, post_id) WHERE a.word <> b.word GROUP BY ALL),
scores AS (
    SELECT 0 AS iteration, word, sum(weight)::BIGINT AS strength, 1::DOUBLE AS score FROM links GROUP BY word
    UNION ALL
    SELECT iteration + 1, l.word, sum(weight)::BIGINT, 0.15 + 0.85 * sum(score * weight / strength)
    FROM links l JOIN scores s ON s.word = l.neighbour WHERE iteration < 20 GROUP BY iteration, l.word)
SELECT word, strength, score FROM scores WHERE iteration = 20"""

STOP_LIST_REVIEW = f"""
WITH {POST_KEYWORDS},
usage AS (
    SELECT word, if(verdict = 'stop', 'active', 'candidate') AS verdict,
           count(DISTINCT (site, post_id)) AS n_posts, count(DISTINCT site) AS n_sites
    FROM tokens t WHERE t.verdict <> 'blank' GROUP BY word, t.verdict)
SELECT * FROM usage
WHERE verdict = 'active' OR (100 * n_posts >= (SELECT count(*) FROM posts)
                             AND 2 * n_sites >= (SELECT count(DISTINCT site) FROM posts))
UNION ALL
SELECT DISTINCT word, 'unused', 0, 0 FROM stop_words ANTI JOIN usage USING (word) WHERE word IS NOT NULL"""

NOISE_REVIEW = rf"""
WITH {FIRST_SEEN_POSTS},
noise AS (SELECT ['ㄷ', '有', '無', 'ㅠ', 'jpg', '?', 'ㅋ', '.'] AS marks),
counts AS (SELECT token, count(*) AS n FROM (SELECT unnest(string_split(title, ' ')) AS token FROM posts) GROUP BY ALL),
met AS (
    SELECT token, n, marks[i] AS mark, marks[i:] AS later,
           string_split(list_reduce([token] || marks[:i - 1], lambda t, m: replace(t, m, '')), marks[i]) AS parts
    FROM counts, noise, range(1, 9) places(i)),
altered AS (
    SELECT *, regexp_matches(
        list_reduce([array_to_string(parts, ' ')] || later[2:],
                    lambda t, m: if(m = 'jpg', regexp_replace(t, 'j( *)p( *)g', '\1\2', 'g'), replace(t, m, ''))),
        '[\p{{L}}\p{{Nd}}] +[\p{{L}}\p{{Nd}}]') AS splices
    FROM met WHERE len(parts) > 1)
SELECT mark, sum(n)::BIGINT AS n_altered, sum(if(splices, n, 0))::BIGINT AS n_spliced,
       array_to_string((list(token ORDER BY n DESC, token) FILTER (splices))[:5], ' ') AS examples
FROM altered GROUP BY mark"""

KEYWORD_SEARCH = f"""
WITH {POST_KEYWORDS}, {WATCH_LISTS},
hits AS (
    SELECT list_name, site, post_id, count(DISTINCT term)::INT AS n_terms, {to_utc("fetched_at")} AS seen_at
    FROM post_words JOIN watch_lists ON term = lower(word) GROUP BY ALL)
SELECT list_name, (row_number() OVER w)::INT AS rank, site, post_id, n_terms, seen_at FROM hits
WINDOW w AS (PARTITION BY list_name ORDER BY n_terms DESC, seen_at DESC, site, post_id) QUALIFY rank <= 20"""

CROSS_SOURCE_WORDS = f"""
WITH {POST_KEYWORDS}, {TAG_OCCURRENCES},
in_posts AS (
    SELECT word, count(*) AS n_posts, {to_utc("min(fetched_at)")} AS first_post_at
    FROM post_words GROUP BY word),
in_tags AS (
    SELECT replace(tag, '#', '') AS word, count(*) AS n_tags, {to_utc("min(ts)")} AS first_tag_at
    FROM occurrences WHERE ts IS NOT NULL GROUP BY word)
SELECT word, n_posts, n_tags, first_post_at, first_tag_at,
       CASE WHEN first_post_at = first_tag_at THEN 'tie' WHEN first_post_at < first_tag_at THEN 'forum'
            ELSE 'hashtag' END AS leader
FROM in_posts JOIN in_tags USING (word)"""

CROSS_SOURCE_ECHO_STREAM = f"""
WITH {POST_KEYWORDS}, {TAG_OCCURRENCES}
SELECT site, post_id, word, count(*) AS n
FROM post_words JOIN occurrences ON word = replace(tag, '#', '')
WHERE abs(epoch_us(received_at) - epoch_us(fetched_at)) <= 60000000 GROUP BY ALL"""
