"""Suggest hashtags from a message's words using association rules.

A tag's score is the highest confidence among the rules that predict it. A message's top ``k`` tags can therefore
only come from the top ``k`` rules of each of its words, so pruning the model to those rules is lossless.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.evaluation import once
from wordtide.functions.hashtags import is_tag
from wordtide.operators.ranking import first_per_group, top_k
from wordtide.operators.tags import prefilter_tagged
from wordtide.session import get_shuffle_partitions

NUM_SUGGESTIONS = 3

# Sentinel for "any word" and "any tag". Real words and tags are never empty.
_WILDCARD_WORD = ""
_PAIRS_PER_ROW = 100_000


def get_first_texts(tweets: DataFrame) -> DataFrame:
    """Return ``tweet_id, text`` from each message's first delivery, dropping rows with nulls."""
    return (
        first_per_group(tweets, ["tweet_id"], ["received_at"])
        .select("tweet_id", "text")
        .dropna()
    )


def learn_rules(
    messages: DataFrame, k: int = NUM_SUGGESTIONS, doubt: int = 30
) -> DataFrame:
    """Return ``word, tag, confidence`` for the ``k`` highest-confidence tags of each word.

    ``doubt`` is a smoothing pseudocount added to each word's frequency, so that a chance co-occurrence of two rare
    words does not produce a strong rule. Every word in a message is paired with every tag in it. Identical
    messages are aggregated first, and the words of oversized messages are split across tasks to avoid skew.
    """
    tokens = F.split("text", " ")
    bags = (
        prefilter_tagged(messages)
        .groupBy("text")
        .count()
        .select(
            "text",
            "count",
            once(F.array_distinct(F.filter(tokens, is_tag))).alias("tags"),
        )
        .filter(F.size("tags") > 0)
        .select(
            "count",
            "tags",
            once(F.array_append(_distinct_words(tokens), _WILDCARD_WORD)).alias(
                "words"
            ),
        )
    )
    is_oversized = F.size("words").cast("long") * F.size("tags") > _PAIRS_PER_ROW
    chunk_size = F.ceil(_PAIRS_PER_ROW / F.size("tags")).cast("int")
    chunks = F.transform(
        F.sequence(F.lit(1), F.size("words"), chunk_size),
        lambda start: F.slice("words", start, chunk_size),
    )
    chunked_bags = bags.filter(is_oversized).withColumn("words", F.explode(chunks))
    cooccurrences = (
        bags.filter(~is_oversized)
        .union(
            chunked_bags.repartition(
                get_shuffle_partitions(messages.sparkSession), "words"
            )
        )
        .select(
            "count",
            "words",
            F.explode(F.array_append("tags", _WILDCARD_WORD)).alias("tag"),
        )
        .select("count", F.explode("words").alias("word"), "tag")
        .groupBy("word", "tag")
        .agg(F.sum("count").alias("n_both"))
    )
    # The wildcard tag holds the word's total count, so it always ranks first and needs one extra slot.
    top_pairs = top_k(cooccurrences, ["word"], [F.desc("n_both"), "tag"], k + 1)
    confidence = F.col("n_both") / (
        F.max("n_both").over(Window.partitionBy("word")) + doubt
    )
    return top_pairs.select("word", "tag", confidence.alias("confidence")).filter(
        F.col("tag") != _WILDCARD_WORD
    )


def suggest_tags(
    messages: DataFrame, rules: DataFrame, k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return ``tweet_id, rank, tag`` for each message's top tags. The most popular tags are always candidates."""
    popular_rules = rules.filter(F.col("word") == _WILDCARD_WORD)
    min_confidence = popular_rules.select(
        F.when(F.count("*") >= k, F.min("confidence")).otherwise(0)
    ).scalar()
    candidates = F.collect_list(
        F.struct((-F.col("confidence")).alias("cost"), "tag")
    ).alias("offers")
    candidates_by_word = (
        rules.filter(F.col("confidence") >= min_confidence)
        .groupBy("word")
        .agg(candidates)
    )
    # The collected array is bounded: at most k candidates per word in the message.
    candidates_by_message = (
        messages.select(
            "tweet_id",
            F.explode_outer(_distinct_words(F.split("text", " "))).alias("word"),
        )
        .join(candidates_by_word, "word", "left")
        .groupBy("tweet_id")
        .agg(F.flatten(F.collect_list("offers")).alias("offers"))
    )
    ranked = candidates_by_message.withColumn(
        "offers",
        F.sort_array(F.concat("offers", popular_rules.select(candidates).scalar())),
    )
    top_tags = ranked.select(
        "tweet_id",
        F.posexplode(F.slice(F.array_distinct("offers.tag"), 1, k)).alias(
            "place", "tag"
        ),
    )
    return top_tags.select("tweet_id", (F.col("place") + 1).alias("rank"), "tag")


def _distinct_words(tokens: Column | str) -> Column:
    return F.array_distinct(
        F.filter(tokens, lambda token: (token != "") & ~token.contains("#"))
    )
