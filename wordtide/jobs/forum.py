"""Forum jobs that extract keywords from new posts and index them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import SEOUL, UTC
from wordtide.functions.documents import KEYWORDS_INDEX
from wordtide.functions.markup import DEFAULT_MARKUP, MarkupConfig
from wordtide.functions.words import NOISE_SUBSTRINGS
from wordtide.operators.documents import KEYWORD_KEYS, build_keyword_documents
from wordtide.operators.keywords import classify_tokens
from wordtide.operators.load_limits import LOAD_LIMIT, admit_capped
from wordtide.operators.marks import admit, admit_sifted, compute_final_watermarks
from wordtide.operators.pages import (
    LINE_KEYS,
    to_listings,
    deduplicate_lines,
    deduplicate_lines_across_polls,
    parse_pages,
    rejected,
)
from wordtide.operators.posts import POST, get_first_seen_posts
from wordtide.plans import forum as plans
from wordtide.scratch import materialize, new_scratch_path
from wordtide.session import run_concurrently
from wordtide.sinks.search_index import create_http_client, publish
from wordtide.sinks.tables import KeyedTable, append_missing, quarantine
from wordtide.sources.lines import stream_lines
from wordtide.sources.tables import read_table, read_tables, stream_table
from wordtide.sources.word_lists import read_stop_words
from wordtide.streaming.first_seen import FirstSeenWords
from wordtide.streaming.forum import FeedKeywords, LiveFeedKeywords, RawPageKeywords

# Matches both the old and the new page design of each layout.
REDESIGNED = MarkupConfig(
    (*DEFAULT_MARKUP.subject_cells, 'td class="topic"'),
    (*DEFAULT_MARKUP.id_markers, "bullpen2&post"),
)


def forum_keywords_from_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    noise: Sequence[str] = NOISE_SUBSTRINGS,
    stop_list: str | None = None,
    limit: int | None = None,
    index_url: str | None = None,
    zone: str = UTC,
    subject_cells: Sequence[str] = DEFAULT_MARKUP.subject_cells,
    id_markers: Sequence[str] = DEFAULT_MARKUP.id_markers,
) -> DataFrame:
    """Backfill the keyword index from stored page snapshots.

    Returns ``site, post_id, word, poll_id, stamp, doc``: one JSON document per keyword of each new post, timestamped
    with the poll that ingested it. Appends these to ``keywords`` and invalid lines to ``quarantine``. The per-board
    watermarks in ``marks`` advance only after the documents are stored and published. Backfilling older pages never
    moves them back.
    """
    output = output or new_scratch_path(spark)
    pages, boards = read_tables(spark, data_dir, "board_pages", "boards")
    parsed = parse_pages(pages, boards, markup=MarkupConfig(subject_cells, id_markers))
    lines = materialize(
        deduplicate_lines_across_polls(parsed)
        if limit is None
        else deduplicate_lines(parsed)
    )
    posts = to_listings(lines)
    new_posts = admit_sifted(posts) if limit is None else admit_capped(posts, limit)
    documents = build_keyword_documents(
        new_posts, read_stop_words(spark, data_dir, stop_list), noise, zone
    )
    index, _ = run_concurrently(
        spark,
        lambda: append_missing(
            documents, f"{output}/{KEYWORDS_INDEX.name}", KEYWORD_KEYS
        ),
        lambda: quarantine(rejected(lines), output, LINE_KEYS),
    )
    publish(index, KEYWORDS_INDEX, KEYWORD_KEYS, create_http_client(index_url))
    watermark_table = _get_marks_table(spark, output)
    watermark_table.upsert(
        compute_final_watermarks(
            posts if limit is None else new_posts, watermark_table.read()
        )
    )
    return index


def page_redesign_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zone: str = SEOUL,
    subject_cells: Sequence[str] = REDESIGNED.subject_cells,
    id_markers: Sequence[str] = REDESIGNED.id_markers,
) -> DataFrame:
    """Recover keywords missed after a board redesign by replaying the snapshots with additional markers.

    Runs ``forum_keywords_from_pages`` with the default markers, then with the given ones, which appends only the
    missing documents. Returns the index with a ``recovered`` flag marking the documents added by the replay.
    """
    output = output or new_scratch_path(spark)
    # Snapshot the index keys before the first replay so that reruns can still identify recovered documents.
    baseline_table = KeyedTable(
        spark, f"{output}/before_replay", "site string, post_id long, word string"
    )
    if baseline_table.is_new:
        baseline_table.replace(
            forum_keywords_from_pages(spark, data_dir, output, zone=zone)
        )
    index = forum_keywords_from_pages(
        spark,
        data_dir,
        output,
        zone=zone,
        subject_cells=subject_cells,
        id_markers=id_markers,
    )
    joined = index.join(
        baseline_table.read().withColumn("known", F.lit(True)), KEYWORD_KEYS, "left"
    )
    return joined.select(
        *KEYWORD_KEYS,
        F.col("known").isNull().alias("recovered"),
        "poll_id",
        "stamp",
        "doc",
    )


def forum_keywords_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally index the listed posts above the watermarks saved by an earlier run or by this job.

    Returns the ``keywords`` table: ``site, post_id, word, poll_id``. It is written before ``marks``, so if the job
    fails between the two writes, the next run finds the same keywords, skips duplicates and advances the watermarks.
    """
    output = output or new_scratch_path(spark)
    listings, saved_watermarks, stop_words = read_tables(
        spark, data_dir, "listings", "saved_marks", "stop_words"
    )
    watermark_table = _get_marks_table(spark, output)
    initial_watermarks = saved_watermarks.select("site", "mark").union(
        watermark_table.read()
    )
    keywords = plans.extract_admitted_keywords(
        admit(listings, initial_watermarks), stop_words
    )
    index = append_missing(keywords, f"{output}/{KEYWORDS_INDEX.name}", KEYWORD_KEYS)
    watermark_table.upsert(compute_final_watermarks(listings, initial_watermarks))
    return index


def capped_forum_keywords(
    spark: SparkSession, data_dir: str, limit: int = LOAD_LIMIT
) -> DataFrame:
    """Run the forum job with a load limit: only a poll's first new tokens are indexed and advance the watermark.

    Returns ``site, post_id, word, poll_id``. Blanks, stop words and duplicates also count toward the limit. A dropped
    post remains eligible in later polls as long as its id is above the watermark.
    """
    listings, stop_words = read_tables(spark, data_dir, "listings", "stop_words")
    return plans.extract_admitted_keywords(admit_capped(listings, limit), stop_words)


def load_limit_loss(
    spark: SparkSession, data_dir: str, limit: int = LOAD_LIMIT
) -> DataFrame:
    """Measure the keywords each board loses to the load limit, to help decide whether to enable it.

    Returns one row per ``site`` that has keywords: ``n_keywords`` (indexed without a limit), ``n_lost`` (dropped by
    the limit) and ``n_gained`` (indexed only with the limit, because a lagging watermark accepts late posts).
    """
    return plans.measure_load_limit_losses(
        *read_tables(spark, data_dir, "listings", "stop_words"), limit
    )


def forum_keywords_raw_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    noise: Sequence[str] = NOISE_SUBSTRINGS,
    stop_list: str | None = None,
    limit: int | None = None,
    index_url: str | None = None,
    zone: str = UTC,
    subject_cells: Sequence[str] = DEFAULT_MARKUP.subject_cells,
    id_markers: Sequence[str] = DEFAULT_MARKUP.id_markers,
) -> DataFrame:
    """Index the keywords of new posts from a stream of undecoded page snapshots.

    Returns the ``keywords`` table, as in ``forum_keywords_from_pages``. Invalid lines and pages with an unknown charset
    go to ``quarantine``. Every published word and watermark update is logged to ``audit``.
    """
    indexer_kwargs = _build_indexer_kwargs(
        spark, data_dir, noise, stop_list, limit, index_url, zone
    )
    job = RawPageKeywords(
        spark,
        output,
        checkpoint,
        markup=MarkupConfig(subject_cells, id_markers),
        **indexer_kwargs,
    )
    return job.run(stream_table(spark, data_dir, "raw_pages"), live=live)


def forum_keywords_feed_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    noise: Sequence[str] = NOISE_SUBSTRINGS,
    stop_list: str | None = None,
    limit: int | None = None,
    index_url: str | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Index the keywords of new posts from the stored line feed, in 3-second tumbling windows of arrival time.

    Returns ``site, post_id, word, stamp, doc`` from the ``keywords`` table, timestamped with the window end. Each
    window is treated as a poll, so a page split across two windows can lose posts. Invalid lines go to ``quarantine``.
    Every published word and watermark update is logged to ``audit``.
    """
    indexer_kwargs = _build_indexer_kwargs(
        spark, data_dir, noise, stop_list, limit, index_url, zone
    )
    job = FeedKeywords(spark, output, checkpoint, **indexer_kwargs)
    return job.run(stream_table(spark, data_dir, "feed_lines"), live=live).drop(
        "poll_id"
    )


def capped_feed_keywords_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    limit: int = LOAD_LIMIT,
    zone: str = UTC,
) -> DataFrame:
    """Run the feed job with a load limit per board and 3-second window, reporting each keyword as indexed or dropped.

    Returns ``site, post_id, word, indexed``, plus ``stamp, doc`` for indexed keywords. Writes the same tables as
    ``forum_keywords_feed_stream``, and writes the keywords that exceed a window's limit to ``shed``.
    """
    job = FeedKeywords(
        spark,
        output,
        checkpoint,
        **_build_indexer_kwargs(
            spark, data_dir, NOISE_SUBSTRINGS, None, limit, None, zone
        ),
    )
    job.run(stream_table(spark, data_dir, "feed_lines"), live=live)
    return job.account()


def socket_keywords(
    spark: SparkSession,
    data_dir: str,
    host: str,
    port: int,
    output: str | None = None,
    noise: Sequence[str] = NOISE_SUBSTRINGS,
    stop_list: str | None = None,
    limit: int | None = None,
    index_url: str | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Index the keywords of new posts from feed lines on a socket, every 3 seconds until stopped.

    Writes the same tables as ``forum_keywords_feed_stream``, using processing-time timestamps. A socket source is not
    replayable, so each run uses a new checkpoint. Watermarks persist across runs in ``output``.
    """
    indexer_kwargs = _build_indexer_kwargs(
        spark, data_dir, noise, stop_list, limit, index_url, zone
    )
    job = LiveFeedKeywords(spark, output, new_scratch_path(spark), **indexer_kwargs)
    return job.run(stream_lines(spark, "socket", host=host, port=str(port)), live=True)


def first_seen_words_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Emit each keyword once per post, ignoring the post id watermark so that edits and late posts are included.

    Returns the ``words`` table: ``site, post_id, word`` and the first ``poll_id`` in which the post contained the word.
    """
    job = FirstSeenWords(
        spark, output, checkpoint, stop_words=read_table(spark, data_dir, "stop_words")
    )
    return job.run(stream_table(spark, data_dir, "listings"), live=live)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every title token as a keyword, a blank or a stop word.

    Returns ``site, post_id, pos, token, word, verdict`` for each post's first-seen title. ``word`` is the token with
    noise removed, and ``verdict`` is ``kept``, ``blank`` or ``stop``.
    """
    listings, stop_words = read_tables(spark, data_dir, "listings", "stop_words")
    return classify_tokens(
        get_first_seen_posts(listings).select(*POST, "title"), stop_words
    )


def keyword_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-board counts at each stage of the forum job, from listing rows to keywords.

    Returns per ``site``: ``n_rows``, ``n_admitted`` (rows above the watermark) and their ``n_tokens``, which is the
    sum of ``n_blank``, ``n_stop``, ``n_repeats`` and ``n_keywords``. Duplicate rows are counted once.
    """
    return plans.compute_keyword_funnel(
        *read_tables(spark, data_dir, "listings", "stop_words")
    )


def web_page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords from the titles of ordinary web pages.

    Returns ``page_id, word, url, n``, where ``n`` is the number of times the word occurs in the page's title element.
    """
    return plans.extract_page_title_keywords(
        *read_tables(spark, data_dir, "pages", "stop_words")
    )


def audit_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log every word sent to either index and every board watermark update to the ``audit`` table.

    Returns ``kind, site, source_id, line``. ``kind`` is ``keyword``, ``mark`` or ``hashtag``, and ``source_id``
    identifies the originating poll or message. Reruns are idempotent.
    """
    events = plans.build_audit_events(
        *read_tables(spark, data_dir, "listings", "tweets", "stop_words")
    )
    return append_missing(events, f"{output or new_scratch_path(spark)}/audit")


def _get_marks_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/marks", "site string, mark long", ["site"])


def _build_indexer_kwargs(
    spark: SparkSession,
    data_dir: str,
    noise: Sequence[str],
    stop_list: str | None,
    limit: int | None,
    index_url: str | None,
    zone: str,
) -> dict:
    """Build the keyword arguments shared by the streaming indexers."""
    return {
        "boards": read_table(spark, data_dir, "boards"),
        "stop_words": read_stop_words(spark, data_dir, stop_list),
        "noise": noise,
        "zone": zone,
        "limit": limit,
        "courier": create_http_client(index_url),
    }
