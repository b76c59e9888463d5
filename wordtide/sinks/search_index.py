"""Bulk indexing of documents into a search index from the executors."""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.folders import Folder
from wordtide.functions.documents import SearchIndex, document_id
from wordtide.operators.ranking import first_per_group
from wordtide.sinks import transports
from wordtide.sinks.transports import BulkClient, FolderTransport, HttpTransport

RECEIPT_SCHEMA = "index_name string, id string, request_id string"

# Pickle the transports by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(transports)


def send(documents: DataFrame, client: BulkClient) -> DataFrame:
    """Lazily send rows of ``index_name, id, body`` and return receipts. Each evaluation sends the documents again.

    A request that exhausts its retries fails the task. Task retries are idempotent: they resend the same ids,
    which overwrites the documents instead of duplicating them.
    """
    return documents.select("index_name", "id", "body").mapInPandas(
        lambda batches: client.deliver(batches), RECEIPT_SCHEMA
    )


def publish(
    documents: DataFrame,
    index: SearchIndex,
    keys: Sequence[str],
    client: BulkClient | None,
) -> None:
    """Eagerly index the ``doc`` column under ids derived from ``keys``. Does nothing if ``client`` is None."""
    if client is not None:
        index_requests = documents.select(
            F.lit(index.name), document_id(*keys), "doc"
        ).toDF("index_name", "id", "body")
        send(index_requests, client).write.format("noop").mode("append").save()


def create_http_client(url: str | None) -> BulkClient | None:
    """Create a bulk client for the search service at ``url``, or return None if no URL is given."""
    return BulkClient(HttpTransport(url)) if url else None


class FolderIndex:
    """A fake search service that stores the documents it receives in a shared directory."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        folder.create()
        self.spark = spark
        self.path = path
        self.transport = FolderTransport(folder.uri)

    def documents(self) -> DataFrame:
        """Return the latest document received for each index and id, as ``index_name, id, body, request_id``."""
        received = self.spark.read.schema(
            f"{RECEIPT_SCHEMA}, body string, received long"
        ).json(self.path)
        return first_per_group(
            received, ["index_name", "id"], [F.desc("received")]
        ).drop("received")
