"""SQL equivalents of the hashtag analysis jobs."""

from wordtide.jobs.common_sql import TAG_OCCURRENCES, floor_timestamp, to_utc

_TAG_PAIRS_CTES = f"""{TAG_OCCURRENCES},
held AS (SELECT DISTINCT tweet_id, tag FROM occurrences),
sizes AS (SELECT tag, count(*) AS n FROM held GROUP BY tag),
pairs AS (
    SELECT a.tag, b.tag AS other_tag, count(*) AS n_both, x.n AS n_tag, y.n AS n_other
    FROM held a JOIN held b ON a.tweet_id = b.tweet_id AND a.tag <> b.tag
    JOIN sizes x ON x.tag = a.tag JOIN sizes y ON y.tag = b.tag
    GROUP BY ALL HAVING n_both >= 2)"""

RUNNING_TAG_COUNTS = f"""
WITH {TAG_OCCURRENCES}
SELECT *, (sum(n) OVER (PARTITION BY tag ORDER BY batch_start))::BIGINT AS total
FROM (SELECT tag, {floor_timestamp("received_at", 10)} AS batch_start, count(*) AS n
      FROM occurrences GROUP BY ALL)"""

RUNNING_TAG_TOTALS_STREAM = f"""
WITH {TAG_OCCURRENCES}
SELECT tag, count(*) AS total, {to_utc("max(received_at)")} AS last_received FROM occurrences GROUP BY tag"""

TAG_SESSIONS_STREAM = f"""
WITH {TAG_OCCURRENCES},
instants AS (SELECT tag, {to_utc("received_at")} AS instant, count(*) AS n FROM occurrences GROUP BY ALL),
gaps AS (SELECT *, instant - lag(instant) OVER (PARTITION BY tag ORDER BY instant) AS gap FROM instants),
waves AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (PARTITION BY tag ORDER BY instant) AS wave
    FROM gaps)
SELECT tag, min(instant) AS first_at, max(instant) AS last_at, sum(n)::BIGINT AS n
FROM waves GROUP BY tag, wave"""

TAG_COUNT_ROLLUP = f"""
WITH {TAG_OCCURRENCES}
SELECT grain, {floor_timestamp("ts", "seconds")} AS period_start, tag, count(*) AS n,
       count(DISTINCT user_id) AS n_authors
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS seconds
      FROM occurrences WHERE ts IS NOT NULL)
GROUP BY ALL"""

TAG_VARIANTS = rf"""
WITH {TAG_OCCURRENCES},
spellings AS (
    SELECT tag, regexp_replace(lower(nfc_normalize(tag)), '[^\p{{L}}\p{{Nd}}_]', '', 'g') AS folded,
           count(*) AS n
    FROM occurrences GROUP BY tag)
SELECT *, (sum(n) OVER (PARTITION BY folded))::BIGINT AS group_n,
       first(tag) OVER (PARTITION BY folded ORDER BY n DESC, tag) AS main_tag
FROM spellings WHERE folded <> ''"""

TAG_DECAY_SCORES = f"""
WITH {TAG_OCCURRENCES},
weighted AS (
    SELECT tag, pow(0.5, ((SELECT epoch_us(max(received_at)) FROM tweets) - epoch_us(received_at)) / 6e8) AS w
    FROM occurrences)
SELECT tag, count(*) AS n, if(sum(w) < 1e-300, 0, sum(w)) AS score FROM weighted GROUP BY tag"""

TAG_LIFECYCLE = f"""
WITH {TAG_OCCURRENCES},
dated AS (SELECT *, {floor_timestamp("ts", 60)} AS minute_start FROM occurrences WHERE ts IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag, minute_start) AS in_minute FROM dated)
SELECT tag, count(*) AS n, {to_utc("min(ts)")} AS first_ts, {to_utc("max(ts)")} AS last_ts,
       first(tweet_id ORDER BY ts, tweet_id, received_at) AS first_tweet_id,
       first(user_id ORDER BY ts, tweet_id, received_at) AS first_user_id,
       count(DISTINCT minute_start) AS n_minutes,
       first(minute_start ORDER BY in_minute DESC, minute_start) AS peak_minute, max(in_minute) AS peak_n
FROM counted GROUP BY tag"""

TAG_FLOODERS = f"""
WITH {TAG_OCCURRENCES},
authors AS (
    SELECT {floor_timestamp("ts", 60)} AS minute_start, tag, user_id, count(*) AS n,
           count(DISTINCT tweet_id) AS n_messages
    FROM occurrences WHERE ts IS NOT NULL GROUP BY ALL)
SELECT minute_start, tag, user_id, n, (sum(n) OVER (PARTITION BY minute_start, tag))::BIGINT AS tag_n,
       n_messages
FROM authors QUALIFY user_id IS NOT NULL AND n >= 10 AND 2 * n > tag_n"""

RELATED_TAGS = f"""
WITH {_TAG_PAIRS_CTES}
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY n_both DESC, other_tag))::INT AS rank, other_tag,
       n_both, n_both * (SELECT count(DISTINCT tweet_id) FROM held) / (n_tag * n_other) AS lift
FROM pairs QUALIFY rank <= 10"""

TAG_CLUSTERS = f"""
WITH RECURSIVE {_TAG_PAIRS_CTES},
links AS MATERIALIZED (FROM pairs WHERE 10 * n_both >= n_tag + n_other - n_both),
reached AS (
    SELECT tag, tag AS origin FROM links
    UNION SELECT other_tag, origin FROM reached JOIN links USING (tag) WHERE origin < other_tag),
members AS (SELECT tag, min(origin) AS cluster_tag FROM reached GROUP BY tag)
SELECT *, count(*) OVER (PARTITION BY cluster_tag) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.tag = members.tag) AS n_links
FROM members"""

FREQUENT_TAG_SETS = f"""
WITH RECURSIVE {TAG_OCCURRENCES},
held AS MATERIALIZED (SELECT DISTINCT tweet_id, tag FROM occurrences),
subsets AS (
    SELECT tweet_id, [tag] AS members FROM held
    UNION ALL
    SELECT tweet_id, list_append(members, tag) FROM subsets JOIN held USING (tweet_id)
    WHERE tag > members[-1] AND len(members) < 4)
SELECT array_to_string(members, ' ') AS tags, len(members)::INT AS set_size, count(*) AS n_messages
FROM subsets WHERE len(members) > 1 GROUP BY members
HAVING n_messages >= 3 AND 2000 * n_messages >= (SELECT count(DISTINCT tweet_id) FROM held)"""
