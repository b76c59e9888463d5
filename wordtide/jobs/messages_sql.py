"""Reference SQL queries for the message and hashtag jobs."""

from wordtide.jobs.common_sql import (
    MATCHING_TEXTS,
    TAG_OCCURRENCES,
    TRACKED_OCCURRENCES,
    WATCH_LISTS,
    floor_timestamp,
    to_utc,
)


def _json_integer(path: str) -> str:
    return f"if(json_type(j, '{path}') IN ('BIGINT', 'UBIGINT'), TRY_CAST(j ->> '{path}' AS BIGINT), NULL)"


def _json_string(path: str) -> str:
    return f"if(json_type(j, '{path}') = 'VARCHAR', j ->> '{path}', NULL)"


INGESTED_LINES = rf"""
fields AS (
    SELECT line_id, received_at, json_exists(j, '$.delete') OR json_exists(j, '$.limit') AS notice,
           {_json_integer("$.id")} AS id, {_json_integer("$.user.id")} AS author, {_json_string("$.lang")} AS language,
           {_json_string("$.text")} AS content, {_json_string("$.created_at")} AS created,
           if(regexp_full_match(created, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z'),
              try_strptime(created, '%Y-%m-%dT%H:%M:%S.%gZ'), NULL) AS written
    FROM (SELECT *, if(json_valid(line), line, NULL)::JSON AS j FROM tweet_lines)),
messages AS (
    SELECT line_id, received_at, id AS tweet_id, written AS ts, author AS user_id, language AS lang,
           content AS text
    FROM fields WHERE NOT notice AND id IS NOT NULL AND written IS NOT NULL AND content IS NOT NULL)"""

_DOCUMENT_COLUMNS = f"""
tweet_id, pos, replace(tag, '#', '') AS word,
strftime({to_utc("received_at")}, '%Y%m%dT%H%M%S.%g+0000') AS stamp,
json_object('@timestamp', stamp, 'word', word)::VARCHAR AS doc"""

TWEET_INGEST = f"""
WITH {INGESTED_LINES}
SELECT line_id,
       CASE WHEN notice THEN 'notice' WHEN tweet_id IS NULL THEN 'rejected' ELSE 'message' END AS outcome,
       tweet_id, ts, user_id, lang, text
FROM fields LEFT JOIN messages USING (line_id)"""

TWEET_ARCHIVE_MERGE = f"""
WITH {INGESTED_LINES},
deliveries AS (
    SELECT tweet_id, {to_utc("ts")} AS ts, received_at, user_id, lang, text, NULL AS line_id FROM tweets
    UNION ALL BY NAME FROM messages)
SELECT tweet_id, ts, {to_utc("received_at")} AS received_at, user_id, lang, text,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN tweet_id IN (SELECT tweet_id FROM tweets) THEN 'updated'
            ELSE 'inserted' END AS action
FROM deliveries d
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY d.received_at DESC, line_id DESC NULLS LAST) = 1"""

HASHTAG_FEED = f"WITH {TAG_OCCURRENCES} SELECT {_DOCUMENT_COLUMNS} FROM occurrences"

HASHTAG_FEED_STREAM = f"""
WITH {TRACKED_OCCURRENCES}
SELECT {_DOCUMENT_COLUMNS} FROM tracked
QUALIFY row_number() OVER (PARTITION BY tweet_id, pos ORDER BY received_at) = 1"""

HASHTAG_FEED_RAW_STREAM = rf"""
WITH {INGESTED_LINES}, {WATCH_LISTS},
pieces AS (
    SELECT *, unnest(string_split(text, ' ')) AS tag, (generate_subscripts(string_split(text, ' '), 1) - 1)::INT AS pos
    FROM messages
    WHERE list_has_any(regexp_extract_all(lower(text), '[\p{{L}}\p{{Nd}}_]+'), (SELECT list(term) FROM watch_lists))
          OR NOT EXISTS (FROM track_terms))
SELECT line_id, pos, tweet_id, replace(tag, '#', '') AS word,
       strftime({to_utc("received_at")} + INTERVAL 9 HOUR, '%Y%m%dT%H%M%S.%g+0900') AS stamp,
       json_object('@timestamp', stamp, 'word', word)::VARCHAR AS doc,
       'Data transfer - word: ' || word || ', num: 0' AS log_line
FROM pieces WHERE starts_with(tag, '#')"""

DELETED_TWEETS_PURGE = f"""
WITH {TAG_OCCURRENCES},
notices AS (
    SELECT {_json_integer("$.delete.id")} AS tweet_id, {to_utc("min(received_at)")} AS noticed_at
    FROM (SELECT *, if(json_valid(line), line, NULL)::JSON AS j FROM tweet_lines)
    WHERE tweet_id IS NOT NULL GROUP BY tweet_id),
deliveries AS (SELECT tweet_id, count(*) AS n_rows FROM tweets GROUP BY ALL),
documents AS (SELECT tweet_id, count(*) AS n_docs FROM occurrences GROUP BY ALL)
SELECT tweet_id,
       CASE WHEN noticed_at IS NULL THEN 'kept' WHEN n_rows IS NULL THEN 'pending' ELSE 'erased' END AS outcome,
       noticed_at, if(outcome = 'kept', n_rows, 0) AS rows_left,
       if(outcome = 'kept', coalesce(n_docs, 0), 0) AS docs_left, coalesce(n_docs, 0) - docs_left AS docs_erased
FROM deliveries LEFT JOIN documents USING (tweet_id) FULL JOIN notices USING (tweet_id)"""

CAPPED_HASHTAG_BATCHES = f"""
WITH {TAG_OCCURRENCES},
batched AS (SELECT *, {floor_timestamp("received_at", 10)} AS batch_start FROM occurrences)
SELECT batch_start, (row_number() OVER (w ORDER BY received_at, tweet_id, pos))::INT AS seq,
       tweet_id, pos, tag, greatest(count(*) OVER w - 1000, 0) AS n_dropped
FROM batched WINDOW w AS (PARTITION BY batch_start) QUALIFY seq <= 1000"""

TRACKED_TWEETS = f"""
WITH {MATCHING_TEXTS}
SELECT list_name, tweet_id, string_agg(DISTINCT term, ' ' ORDER BY term) AS terms,
       {to_utc("min(received_at)")} AS first_received
FROM tweets JOIN matching_texts USING (text) GROUP BY list_name, tweet_id"""

TRACK_TERM_REVIEW = rf"""
WITH {MATCHING_TEXTS},
hits AS (
    SELECT *, count(*) OVER (PARTITION BY list_name, tweet_id) = 1 AS alone
    FROM (SELECT DISTINCT list_name, term, tweet_id FROM tweets JOIN matching_texts USING (text)))
SELECT list_name, term,
       CASE WHEN NOT regexp_full_match(term, '[\p{{L}}\p{{Nd}}_]+') THEN 'unusable'
            WHEN count(tweet_id) = 0 THEN 'unused' WHEN bool_or(alone) THEN 'active' ELSE 'redundant' END AS verdict,
       count(tweet_id) AS n_messages, count(*) FILTER (alone) AS n_only
FROM watch_lists LEFT JOIN hits USING (list_name, term) WHERE term IS NOT NULL GROUP BY list_name, term"""

STREAM_SILENCES = f"""
WITH gaps AS (SELECT received_at AS since, lead(received_at) OVER (ORDER BY received_at) AS until FROM tweets)
SELECT {to_utc("since")} AS gap_start, {to_utc("until")} AS gap_end,
       (SELECT count(*) FROM tweets WHERE since < ts AND ts < until) AS n_written
FROM gaps WHERE epoch_us(until) - epoch_us(since) > 60000000"""

LATENESS_LOSS = """
WITH lags AS (
    SELECT max(epoch_us(ts)) OVER (
               ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - epoch_us(ts) AS lag,
           len([piece FOR piece IN string_split(text, ' ') IF starts_with(piece, '#')]) AS n_tags
    FROM tweets WHERE ts IS NOT NULL)
SELECT allowance_s, (SELECT count(*) FROM lags) AS n_rows, count(lag) AS n_late,
       coalesce(sum(n_tags), 0)::BIGINT AS n_late_tags
FROM (VALUES (2), (10), (60), (300), (1800)) allowances(allowance_s)
LEFT JOIN lags ON lag > allowance_s * 1000000::BIGINT
GROUP BY allowance_s"""
