"""Streaming interval join between forum keywords and hashtags."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE, to_bucket_index
from wordtide.functions.hashtags import tag_word
from wordtide.operators.documents import KEYWORD_KEYS
from wordtide.operators.keywords import keywords
from wordtide.operators.posts import POST, filter_valid_posts
from wordtide.operators.ranges import count_nearby, prefilter_nearby
from wordtide.operators.tags import hashtags
from wordtide.scratch import cached
from wordtide.sinks.tables import KeyedTable, PaneTable
from wordtide.streaming.first_seen import deduplicate_first_seen
from wordtide.streaming.job import StreamJob


@dataclass(kw_only=True)
class KeywordEchoes(StreamJob):
    """Counts matching hashtags within one minute before or after each keyword of a newly seen post.

    Either stream may lag the other by any amount, so both sides are persisted to tables in one-minute panes.
    Each batch computes counts for its new keywords and recomputes them for older keywords near its new hashtags.
    """

    stop_words: DataFrame

    output_mode = "update"

    def open_tables(self) -> None:
        key_schema = "site string, post_id long, word string"
        self.keywords = self.table(
            PaneTable, "keywords", f"{key_schema}, at timestamp, pane long"
        )
        self.uses = self.table(
            PaneTable, "uses", "word string, at timestamp, pane long, n long"
        )
        self.echoes = self.table(
            KeyedTable, "echoes", f"{key_schema}, n long", keys=KEYWORD_KEYS
        )

    def plan(self, listings: DataFrame, tweets: DataFrame) -> DataFrame:
        posts = deduplicate_first_seen(
            filter_valid_posts(listings),
            POST,
            ["poll_id", "line_no", "fetched_at", "title"],
        )
        post_words = keywords(posts, self.stop_words).select(
            *KEYWORD_KEYS, F.col("fetched_at").alias("at")
        )
        tag_words = hashtags(tweets, F.col("received_at").alias("at")).select(
            tag_word("tag").alias("word"), "at"
        )
        return post_words.unionByName(tag_words, allowMissingColumns=True).withColumn(
            "pane", to_bucket_index("at", MINUTE)
        )

    def write(self, batch: DataFrame, batch_number: int) -> None:
        is_tag = F.col("site").isNull()
        with cached(batch):
            self.keywords.append(batch.filter(~is_tag), batch_number)
            self.uses.append(
                batch.filter(is_tag)
                .groupBy("word", "at", "pane")
                .agg(F.count("*").alias("n")),
                batch_number,
            )
        keyword_extent = self.keywords.extents[batch_number]
        tag_extent = self.uses.extents[batch_number]

        affected_keywords = prefilter_nearby(
            self.keywords.around([tag_extent], 1, before=batch_number),
            self.uses.read(last=1),
            "word",
            MINUTE,
        )
        keywords_to_count = self.keywords.read(last=1).unionByName(affected_keywords)
        tag_counts = self.uses.around([keyword_extent, tag_extent], 2)
        with (
            cached(
                prefilter_nearby(keywords_to_count, tag_counts, "word", MINUTE)
            ) as probes,
            cached(prefilter_nearby(tag_counts, probes, "word", MINUTE)) as events,
        ):
            self.echoes.upsert(
                count_nearby(probes, events, "word", MINUTE).filter(F.col("n") > 0),
                batch_number,
            )

    def result(self) -> DataFrame:
        return self.echoes.read()
