"""A message archive and its hashtag index, with hard deletes driven by delete notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.documents import HASHTAGS_INDEX
from wordtide.functions.hashtags import tags_of
from wordtide.operators.documents import (
    HASHTAG_DOCUMENTS_SCHEMA,
    build_hashtag_documents,
)
from wordtide.operators.tags import hashtags
from wordtide.sinks.tables import AppendTable, KeyedTable
from wordtide.sources.schemas import SCHEMAS


class MessageStore:
    """Manage the ``archive`` and ``hashtags`` tables, the ``notices`` history and the ``erased`` audit log.

    Erasures are logged before they are applied, and each table is updated atomically. After a failure at any
    point, all tables remain readable and the next ``purge`` completes the work. Table versions written by earlier
    runs stay on disk until a retention job removes them.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.archive = KeyedTable(
            spark, f"{output}/archive", SCHEMAS["tweets"], tidy=True
        )
        self.index = KeyedTable(
            spark,
            f"{output}/{HASHTAGS_INDEX.name}",
            HASHTAG_DOCUMENTS_SCHEMA,
            tidy=True,
        )
        self.notices = AppendTable(
            spark, f"{output}/notices", "tweet_id long, noticed_at timestamp"
        )
        self.erased = AppendTable(
            spark, f"{output}/erased", "tweet_id long, docs_erased long"
        )

    def load(self, tweets: DataFrame) -> None:
        """Insert missing deliveries and documents. Messages with a delete notice are skipped and logged as erased."""
        self._record_erasures(tweets)
        retained = self._by_notice(tweets, "left_anti")
        documents = build_hashtag_documents(
            hashtags(retained, "tweet_id", "received_at")
        )
        for table, rows in ((self.archive, retained), (self.index, documents)):
            if table.is_new:
                table.replace(rows)
            elif not (missing_rows := rows.exceptAll(table.read())).isEmpty():
                table.replace(table.read().union(missing_rows))

    def purge(self, notices: DataFrame) -> None:
        """Record ``tweet_id, noticed_at`` notices and delete every message with a new or earlier notice.

        Tables with nothing to delete are not rewritten.
        """
        self.notices.append_missing(notices.distinct())
        self._record_erasures(self.archive.read())
        for table in (self.index, self.archive):
            if not self._by_notice(table.read(), "left_semi").isEmpty():
                table.replace(self._by_notice(table.read(), "left_anti"))

    def account(self) -> DataFrame:
        """Report the ``outcome`` and remaining row and document counts for each message loaded or named in a notice."""
        combined = self.notices.read()
        for source in (
            self.archive.read().select("tweet_id", F.lit(1).alias("rows_left")),
            self.index.read().select("tweet_id", F.lit(1).alias("docs_left")),
            self.erased.read(),
        ):
            combined = combined.unionByName(source, allowMissingColumns=True)
        outcome = F.when(F.count("noticed_at") == 0, "kept").when(
            F.count("docs_erased") == 0, "pending"
        )
        counts = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("rows_left", "docs_left", "docs_erased")
        )
        return combined.groupBy("tweet_id").agg(
            outcome.otherwise("erased").alias("outcome"),
            F.min("noticed_at").alias("noticed_at"),
            *counts,
        )

    def _record_erasures(self, tweets: DataFrame) -> None:
        n_documents = F.coalesce(F.sum(F.array_size(tags_of("text"))), F.lit(0)).alias(
            "docs_erased"
        )
        to_erase = self._by_notice(tweets, "left_semi")
        self.erased.append_missing(
            to_erase.groupBy("tweet_id").agg(n_documents), ["tweet_id"]
        )

    def _by_notice(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.notices.read(), "tweet_id", how)
