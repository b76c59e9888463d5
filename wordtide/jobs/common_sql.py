"""Common table expressions (CTEs) shared by the jobs' reference queries."""

TAG_OCCURRENCES = """
occurrences AS (
    SELECT * FROM (
        SELECT tweet_id, ts, received_at, user_id, text, unnest(string_split(text, ' ')) AS tag,
               (generate_subscripts(string_split(text, ' '), 1) - 1)::INT AS pos
        FROM tweets)
    WHERE starts_with(tag, '#'))"""

WATCH_LISTS = """
watch_lists AS (
    SELECT DISTINCT list_name, regexp_replace(lower(term), '^#', '') AS term FROM track_terms)"""

MATCHING_TEXTS = rf"""{WATCH_LISTS},
matching_texts AS (
    SELECT DISTINCT list_name, term, text
    FROM (SELECT text, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{Nd}}_]+')) AS term FROM tweets)
    JOIN watch_lists USING (term))"""

TRACKED_OCCURRENCES = f"""{TAG_OCCURRENCES}, {MATCHING_TEXTS},
tracked AS (
    SELECT * FROM occurrences
    WHERE text IN (SELECT text FROM matching_texts) OR NOT EXISTS (FROM track_terms))"""

FIRST_SEEN_POSTS = """
posts AS (
    SELECT * FROM listings WHERE post_id > 0
    QUALIFY row_number() OVER (PARTITION BY site, post_id ORDER BY poll_id, line_no) = 1)"""


def build_new_posts_ctes(source: str) -> str:
    """Build the CTEs ``marked`` (source rows with the watermark before their poll) and ``admitted`` (rows above it)."""
    return f"""
marked AS (
    SELECT *, greatest(0, max(post_id) OVER (
        PARTITION BY site ORDER BY poll_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark_before
    FROM {source}),
admitted AS (SELECT * FROM marked WHERE post_id > mark_before)"""


def build_keyword_ctes(source: str) -> str:
    """Build the CTEs ``tokens`` (one classified row per title token) and ``keywords`` (no blanks or stop words)."""
    return f"""
tokens AS (
    SELECT *, translate(replace(translate(token, 'ㄷ有無ㅠ', ''), 'jpg', ''), '?ㅋ.', '') AS word,
           CASE WHEN word IN ('', ',') THEN 'blank'
                WHEN list_contains((SELECT list(s.word) FROM stop_words s), word) THEN 'stop'
                ELSE 'kept' END AS verdict
    FROM (SELECT * EXCLUDE (title), unnest(string_split(rtrim(title, ' '), ' ')) AS token,
                 (generate_subscripts(string_split(rtrim(title, ' '), ' '), 1) - 1)::INT AS pos
          FROM {source} WHERE rtrim(title, ' ') <> '')),
keywords AS (SELECT * FROM tokens WHERE verdict = 'kept')"""


POST_KEYWORDS = f"""{FIRST_SEEN_POSTS}, {build_keyword_ctes("posts")},
post_words AS (SELECT DISTINCT site, post_id, fetched_at, word FROM keywords)"""


def epoch_floor(timestamp: str, bucket_seconds: int | str) -> str:
    """Return SQL for the start of a timestamp's bucket, in epoch seconds."""
    return f"(floor(epoch_us({timestamp}) / 1e6 / {bucket_seconds})::BIGINT * {bucket_seconds})"


def epoch_to_timestamp(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def floor_timestamp(timestamp: str, bucket_seconds: int | str) -> str:
    """Return SQL for the start of a timestamp's bucket, as a UTC timestamp."""
    return epoch_to_timestamp(epoch_floor(timestamp, bucket_seconds))


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"
