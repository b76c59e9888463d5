"""Search index maintenance and document delivery jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.documents import INDEXES
from wordtide.operators.documents import KEYWORD_KEYS
from wordtide.operators.keywords import extract_post_keywords
from wordtide.operators.rejects import is_rejected, keep_raw_if_rejected
from wordtide.plans import index as plans
from wordtide.plans.delivery import deliver
from wordtide.scratch import cached, materialize, new_scratch_path
from wordtide.session import run_concurrently
from wordtide.sinks.search_index import FolderIndex
from wordtide.sinks.tables import KeyedTable, append_missing, quarantine
from wordtide.sinks.transports import BulkClient, HttpTransport
from wordtide.sources.tables import read_table, read_tables

_ENTRIES = "site string, post_id long, word string, indexed_at timestamp, action string"
_WORKING_COPY = "doc_id long, site string, post_id long, word string, sent_at timestamp, copies long"


def index_document_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite unescaped documents as valid JSON, one directory per index. Unparseable ones go to ``quarantine``.

    Returns ``doc_id, index_name, site, ok`` for every document, plus ``sent_at, word, post_id, doc`` if ``ok`` is true.
    """
    output = output or new_scratch_path(spark)
    index_docs = read_table(spark, data_dir, "index_docs")
    repaired = materialize(
        plans.repair_documents(index_docs).withColumn(
            "body", F.when(~F.col("ok"), F.col("body"))
        )
    )

    def write_index(index_name: str) -> None:
        documents = repaired.filter(F.col("ok") & (F.col("index_name") == index_name))
        append_missing(
            documents.select("doc_id", "site", "doc"),
            f"{output}/{index_name}",
            ["doc_id"],
        )

    run_concurrently(
        spark,
        *(partial(write_index, index.name) for index in INDEXES),
        partial(
            quarantine,
            repaired.filter(~F.col("ok")).select(*index_docs.columns),
            output,
            ["doc_id"],
        ),
    )
    return repaired.select(
        "doc_id", "index_name", "site", "ok", "sent_at", "word", "post_id", "doc"
    )


def keyword_index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the keywords of all listed posts into the ``index`` table without creating duplicates.

    Returns ``site, post_id, word``, the earliest timestamp as ``indexed_at``, and an ``action`` of ``inserted``,
    ``matched`` or ``kept``. The first run bootstraps the table from the stored documents and writes invalid ones to
    ``quarantine``.
    """
    output = output or new_scratch_path(spark)
    index_docs, listings, stop_words = read_tables(
        spark, data_dir, "index_docs", "listings", "stop_words"
    )
    index_table = KeyedTable(spark, f"{output}/index", _ENTRIES, KEYWORD_KEYS)
    if index_table.is_new:
        reject_reason = F.when(~F.col("ok"), "unreadable").when(
            F.col("site").isNull(), "no_site"
        )
        validated = (
            plans.repair_keyword_documents(index_docs)
            .drop("doc")
            .withColumn("reason", reject_reason)
        )
        with cached(keep_raw_if_rejected(validated, "body")) as documents:
            quarantine(
                documents.filter(is_rejected()).select(*index_docs.columns, "reason"),
                output,
                ["doc_id"],
            )
            index_table.replace(
                plans.build_index_entries(documents.filter(~is_rejected()))
            )
    index_table.upsert(
        plans.compute_entry_changes(
            index_table.read(), extract_post_keywords(listings, stop_words)
        )
    )
    return index_table.read()


def index_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove stop words and duplicates from a working copy of the keyword index, recording each in ``removed``.

    Returns the ``index`` table: ``doc_id, site, post_id, word, sent_at`` of the earliest document per key, and the
    number of documents it represents as ``copies``. A failure leaves either the old or the new table intact.
    """
    output = output or new_scratch_path(spark)
    index_docs, stop_words = read_tables(spark, data_dir, "index_docs", "stop_words")
    index_table = KeyedTable(spark, f"{output}/index", _WORKING_COPY)
    if index_table.is_new:
        index_table.replace(
            plans.repair_keyword_documents(index_docs)
            .filter("ok")
            .withColumn("copies", F.lit(1).cast("long"))
        )
    entries = index_table.read()
    with cached(plans.compact_entries(entries, stop_words)) as compacted:
        append_missing(
            plans.find_removed_entries(entries, compacted, stop_words),
            f"{output}/removed",
            ["doc_id"],
        )
        index_table.replace(compacted)
    return index_table.read()


def index_bulk_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Send the stored documents in bulk to a mock index and reconcile them against what it received.

    Returns ``doc_id, index_name, outcome, received_body, request_id``. Each document is either delivered, or written to
    ``dead_letters`` as invalid or missing. Requests contain up to 500 documents. A failed request is retried or fails
    the job.
    """
    output = output or new_scratch_path(spark)
    mock_index = FolderIndex(spark, f"{output}/receiver")
    outcomes = deliver(
        read_table(spark, data_dir, "index_docs"),
        BulkClient(mock_index.transport),
        output,
    )
    received_docs = mock_index.documents().select(
        F.col("id").cast("long").alias("doc_id"),
        "index_name",
        F.col("body").alias("received_body"),
        "request_id",
    )
    return outcomes.join(received_docs, ["doc_id", "index_name"], "left")


def http_index_delivery(
    spark: SparkSession, data_dir: str, index_url: str, output: str | None = None
) -> DataFrame:
    """Send the stored documents in bulk to a running search service over HTTP.

    Returns ``doc_id, index_name, outcome``, as in ``index_bulk_delivery``. A rerun sends only unacknowledged documents.
    """
    client = BulkClient(HttpTransport(index_url))
    return deliver(
        read_table(spark, data_dir, "index_docs"),
        client,
        output or new_scratch_path(spark),
    )


def index_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent words per index and five-minute bucket.

    Returns ``index_name, bucket_start, rank, word, n``, and the bucket's total document count as ``bucket_n``.
    """
    return plans.top_words(read_table(spark, data_dir, "index_docs"))
