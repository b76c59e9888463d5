"""Jobs that ingest the message stream and index its hashtags as documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import SEOUL, UTC
from wordtide.functions.documents import HASHTAGS_INDEX
from wordtide.operators.documents import HASHTAG_KEYS, build_hashtag_documents
from wordtide.operators.load_limits import LOAD_LIMIT, cap_occurrences
from wordtide.operators.rejects import is_rejected, keep_raw_if_rejected
from wordtide.operators.tags import hashtags, prefilter_tagged, filter_by_terms
from wordtide.plans import messages as plans
from wordtide.plans.purge import MessageStore
from wordtide.scratch import materialize, new_scratch_path
from wordtide.session import run_concurrently
from wordtide.sinks.search_index import create_http_client, publish
from wordtide.sinks.tables import (
    TEXT_LINE_SCHEMA,
    AppendTable,
    KeyedTable,
    append_missing,
    quarantine,
)
from wordtide.sources.schemas import SCHEMAS
from wordtide.sources.tables import (
    read_table,
    read_tables,
    stream_table,
    stream_unordered_table,
)
from wordtide.sources.word_lists import read_terms
from wordtide.streaming.hashtags import HashtagFeed, RawHashtagFeed

_ARCHIVE = f"{SCHEMAS['tweets']}, action string, line_id long"


def tweet_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw JSON lines into the ``messages`` table, skipping notices and quarantining invalid lines.

    Returns every ``line_id`` with its ``outcome`` (message, notice or rejected), plus ``tweet_id, ts, user_id, lang,
    text`` for messages. The ``quarantine`` table stores each rejected line's text and rejection reason.
    """
    output = output or new_scratch_path(spark)
    lines = read_table(spark, data_dir, "tweet_lines")
    parsed = materialize(keep_raw_if_rejected(plans.parse_lines(lines)))
    rejected_lines = parsed.filter(is_rejected()).select(*lines.columns, "reason")
    run_concurrently(
        spark,
        lambda: append_missing(
            plans.extract_messages(parsed), f"{output}/messages", ["line_id"]
        ),
        lambda: quarantine(rejected_lines, output, ["line_id"]),
    )
    return parsed.select("line_id", "outcome", *plans.MESSAGE_FIELDS)


def tweet_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert messages from raw lines into the ``archive`` table, which holds the latest delivery of each message.

    The first run initializes the archive from ``tweets``. Returns the archive: the columns of ``tweets``, plus an
    ``action`` recording whether the message has since been inserted, updated or kept.
    """
    tweets, lines = read_tables(spark, data_dir, "tweets", "tweet_lines")
    archive = KeyedTable(
        spark, f"{output or new_scratch_path(spark)}/archive", _ARCHIVE, ["tweet_id"]
    )
    if archive.is_new:
        archive.replace(plans.build_initial_archive(tweets))
    archive.upsert(
        plans.compute_archive_changes(
            archive.read(), plans.extract_messages(plans.parse_lines(lines))
        )
    )
    return archive.read().drop("line_id")


def hashtag_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    terms: Sequence[str] = (),
    limit: int | None = None,
    index_url: str | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Backfill the hashtag index with one JSON document per hashtag in messages that match any of the terms.

    Returns ``tweet_id, pos, word, stamp, doc``, timestamped with the message's arrival time; a message delivered twice
    is counted twice. Documents are written to the ``hashtags`` text table. The ``ledger`` table records each document's
    source delivery, so reruns are idempotent while identical documents from different messages are still added.
    """
    output = output or new_scratch_path(spark)
    tweets = filter_by_terms(
        prefilter_tagged(read_table(spark, data_dir, "tweets")), terms
    )
    occurrences = cap_occurrences(hashtags(tweets, "tweet_id", "received_at"), limit)
    ledger = AppendTable(
        spark,
        f"{output}/ledger",
        "tweet_id long, received_at timestamp, pos int, tag string",
    )
    is_first_load = ledger.is_new
    ledger.append_missing(occurrences)
    index = AppendTable(
        spark, f"{output}/{HASHTAGS_INDEX.name}", TEXT_LINE_SCHEMA, "text"
    )
    for batch_id in range(index.next_number, ledger.next_number):
        new_documents = build_hashtag_documents(
            ledger.read(before=batch_id + 1, last=1), zone
        )
        index.append(new_documents.select(F.col("doc").alias("value")), batch_id)
    documents = build_hashtag_documents(
        ledger.read() if is_first_load else occurrences, zone
    )
    publish(documents, HASHTAGS_INDEX, HASHTAG_KEYS, create_http_client(index_url))
    return documents


def hashtag_feed_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    terms: Sequence[str] | None = None,
    limit: int | None = None,
    index_url: str | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Index the hashtags of tracked messages as they arrive. ``terms`` defaults to the terms of all watch lists.

    Returns the ``hashtags`` table: ``tweet_id, pos, word, stamp, doc``. Each position in a message is indexed once,
    from its first delivery, so redeliveries and restarts create no duplicates. Every word sent is logged in ``audit``.
    """
    terms = read_terms(spark, data_dir, terms)
    http_client = create_http_client(index_url)
    job = HashtagFeed(
        spark,
        output,
        checkpoint,
        terms=terms,
        zone=zone,
        limit=limit,
        courier=http_client,
    )
    return job.run(stream_table(spark, data_dir, "tweets"), live=live)


def hashtag_feed_raw_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    terms: Sequence[str] | None = None,
    index_url: str | None = None,
    zone: str = SEOUL,
) -> DataFrame:
    """Index the hashtags of tracked messages directly from raw JSON lines, logging every word sent.

    Returns the ``hashtags`` table (``line_id, pos, tweet_id, word, stamp, doc``) with each document's ``log_line``
    from ``audit``. A message delivered twice is indexed twice. Notices are skipped, and invalid lines are written to
    ``quarantine``. ``terms`` defaults to the terms of all watch lists.
    """
    terms = read_terms(spark, data_dir, terms)
    http_client = create_http_client(index_url)
    job = RawHashtagFeed(
        spark, output, checkpoint, terms=terms, zone=zone, courier=http_client
    )
    return job.run(stream_unordered_table(spark, data_dir, "tweet_lines"), live=live)


def deleted_tweets_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Permanently delete the messages referenced by delete notices from the ``archive`` and ``hashtags`` tables.

    Returns, per ``tweet_id``, the ``outcome`` (kept, erased, or pending if the message has not arrived yet), the time
    of the first notice (``noticed_at``), and ``rows_left, docs_left, docs_erased``. Later loads never reinsert a
    message that has a delete notice.
    """
    tweets, lines = read_tables(spark, data_dir, "tweets", "tweet_lines")
    store = MessageStore(spark, output or new_scratch_path(spark))
    store.load(tweets)
    store.purge(plans.extract_delete_notices(lines))
    return store.account()


def capped_hashtag_batches(
    spark: SparkSession, data_dir: str, limit: int = LOAD_LIMIT
) -> DataFrame:
    """Keep the first ``limit`` hashtags of each 10-second batch and count those dropped by load shedding.

    Returns ``batch_start, seq, tweet_id, pos, tag, n_dropped``, numbered in arrival order.
    """
    return plans.cap_batches(read_table(spark, data_dir, "tweets"), limit)


def tracked_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages that mention each watch list's terms.

    Returns ``list_name, tweet_id``, the matching ``terms`` joined by spaces, and the arrival time of the first
    matching delivery (``first_received``).
    """
    return plans.tracked(*read_tables(spark, data_dir, "tweets", "track_terms"))


def track_term_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit watch list terms against the messages they match.

    Returns ``list_name, term, verdict``, the number of messages the term matches (``n_messages``), and the number that
    no other term in its list matches (``n_only``). A term is unusable if it is not a single word, unused if it matches
    nothing, redundant if ``n_only`` is 0, and active otherwise.
    """
    return plans.audit_track_terms(
        *read_tables(spark, data_dir, "tweets", "track_terms")
    )


def stream_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a minute between message arrivals and distinguish delivery stalls from inactivity.

    Returns the arrival times bounding each gap as ``gap_start, gap_end``, and the number of deliveries whose event time
    falls inside it (``n_written``). A high count indicates that messages were delayed.
    """
    return plans.find_arrival_gaps(read_table(spark, data_dir, "tweets"))


def lateness_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data dropped at each allowed lateness, to help choose how long windows stay open.

    Returns, for each ``allowance_s``, the number of rows with an event time (``n_rows``), the number that lag the
    maximum event time of earlier arrivals by more than the allowance (``n_late``), and the number of hashtags in those
    late rows (``n_late_tags``).
    """
    return plans.measure_loss_by_allowed_lateness(read_table(spark, data_dir, "tweets"))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery delay percentiles per ten-minute bucket to monitor stream lag.

    Returns ``bucket_start, n, p50, p95, p99, max_delay``, bucketed by arrival time, with delays in seconds.
    """
    return plans.compute_delay_percentiles(read_table(spark, data_dir, "tweets"))
