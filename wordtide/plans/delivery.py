"""Deliver stored documents to a search index and record the outcome for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.strict_json import parse_object
from wordtide.scratch import materialize
from wordtide.sinks.search_index import RECEIPT_SCHEMA, send
from wordtide.sinks.tables import AppendTable, append_missing
from wordtide.sinks.transports import BulkClient


def deliver(index_docs: DataFrame, client: BulkClient, output_dir: str) -> DataFrame:
    """Send the documents that are valid JSON objects, and return ``doc_id, index_name, outcome`` for all documents.

    The outcome is delivered, invalid or missing. The latter two are written to ``dead_letters``. Delivered
    documents are recorded in ``receipts``, so later runs do not resend them.
    """
    body = F.col("body")
    outcome = (
        F.when(body.isNull(), "missing")
        .when(parse_object(body).isNull(), "invalid")
        .otherwise("delivered")
    )
    classified_docs = materialize(index_docs.withColumn("outcome", outcome))
    is_valid = F.col("outcome") == "delivered"
    append_missing(
        classified_docs.filter(~is_valid), f"{output_dir}/dead_letters", ["doc_id"]
    )

    receipts = AppendTable(
        index_docs.sparkSession, f"{output_dir}/receipts", RECEIPT_SCHEMA
    )
    valid_docs = classified_docs.filter(is_valid).withColumn(
        "id", F.col("doc_id").cast("string")
    )
    receipts.append(send(receipts.missing(valid_docs, ["index_name", "id"]), client))
    return classified_docs.select("doc_id", "index_name", "outcome")
