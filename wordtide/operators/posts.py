"""Posts among the rows of repeated polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.blocks import plan_skew_blocks
from wordtide.operators.ranking import first_per_group

POST = ["site", "post_id"]
POLL_KEYS = ["site", "poll_id"]
# The same key for sorting by: a sort compares a prefix of its first column, so that should be the most varied.
POST_KEYS_ID_FIRST = ["post_id", "site"]


def filter_valid_posts(listings: DataFrame) -> DataFrame:
    """The rows that show a post: those with a positive id."""
    return listings.filter(F.col("post_id") > 0)


def get_first_seen_posts(listings: DataFrame) -> DataFrame:
    """One row per post: the topmost one in the first poll that shows it."""
    return first_per_group(
        filter_valid_posts(listings), POST_KEYS_ID_FIRST, ["poll_id", "line_no"]
    )


def plan_poll_blocks(listings: DataFrame) -> Column | None:
    """Blocks of consecutive polls for the boards that are too large for one task; None if no board is."""
    return plan_skew_blocks(listings, ["site"], "poll_id")


def to_post_baskets(words: DataFrame) -> DataFrame:
    """The keywords of posts as ``basket, item`` rows, for the co-occurrence and graph operators."""
    return words.select(
        F.concat_ws("/", *POST).alias("basket"), F.col("word").alias("item")
    )
