"""DuckDB reference queries for the index jobs."""

from wordtide.jobs.common_sql import POST_KEYWORDS, floor_timestamp, to_utc

_REPAIRED_CTES = r"""
matched AS (
    SELECT *, CASE index_name
        WHEN 'keywords' THEN regexp_extract(body,
            '(?s)^\{"@timestamp":"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4})",'
            || '"word":"(.*)","number":"(\d{1,18})"\}$', ['t', 'w', 'n'])
        WHEN 'hashtags' THEN regexp_extract(body,
            '(?s)^\{"@timestamp":"(\d{8}T\d{6}\.\d{3}[+-]\d{4})","word":"(.*)"()\}$', ['t', 'w', 'n'])
        END AS m
    FROM index_docs),
timed AS (
    SELECT *, make_timestamp(epoch_us(
        try_strptime(m.t, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y%m%dT%H%M%S.%g%z']))) AS sent_at
    FROM matched),
repaired AS (
    SELECT doc_id, index_name, site, sent_at IS NOT NULL AS ok, sent_at,
           if(ok, m.w, NULL) AS word, if(ok, TRY_CAST(m.n AS BIGINT), NULL) AS post_id,
           CASE WHEN NOT ok THEN NULL
                WHEN m.n = '' THEN json_object('@timestamp', m.t, 'word', m.w)
                ELSE json_object('@timestamp', m.t, 'word', m.w, 'number', m.n) END::VARCHAR AS doc
    FROM timed)"""

INDEX_DOCUMENT_REPAIR = f"WITH {_REPAIRED_CTES} SELECT * FROM repaired"

KEYWORD_INDEX_UPSERT = f"""
WITH {_REPAIRED_CTES}, {POST_KEYWORDS},
entries AS (
    SELECT site, post_id, word, sent_at, true AS stored FROM repaired
    WHERE ok AND index_name = 'keywords' AND site IS NOT NULL
    UNION ALL SELECT site, post_id, word, {to_utc("fetched_at")}, false FROM post_words)
SELECT site, post_id, word, min(sent_at) AS indexed_at,
       CASE WHEN bool_and(stored) THEN 'kept' WHEN bool_or(stored) THEN 'matched'
            ELSE 'inserted' END AS action
FROM entries GROUP BY site, post_id, word"""

INDEX_COMPACTION = f"""
WITH {_REPAIRED_CTES}
SELECT first(doc_id ORDER BY sent_at, doc_id) AS doc_id, site, post_id, word,
       min(sent_at) AS sent_at, count(*) AS copies
FROM repaired r ANTI JOIN stop_words USING (word)
WHERE ok AND index_name = 'keywords'
GROUP BY site, post_id, word, if(site IS NULL, r.doc_id, NULL)"""

INDEX_TOP_WORDS = f"""
WITH {_REPAIRED_CTES},
counts AS (
    SELECT index_name, {floor_timestamp("sent_at", 300)} AS bucket_start, word, count(*) AS n
    FROM repaired WHERE ok GROUP BY ALL)
SELECT index_name, bucket_start, (row_number() OVER (w ORDER BY n DESC, word))::INT AS rank, word, n,
       (sum(n) OVER w)::BIGINT AS bucket_n
FROM counts WINDOW w AS (PARTITION BY index_name, bucket_start) QUALIFY rank <= 10"""
