"""Machine learning jobs on post titles and messages."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.folders import Folder
from wordtide.models import forecast, issues, suggestions, synonyms, topics
from wordtide.operators.keywords import extract_post_keywords
from wordtide.operators.posts import POST, get_first_seen_posts, filter_valid_posts
from wordtide.scratch import materialize, new_scratch_path
from wordtide.sinks.tables import upsert
from wordtide.sources.tables import read_table, read_tables

# Ids divisible by this value are held out of training so that the output can be used to evaluate the model.
HOLD_OUT_EVERY = 5


def title_topic_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a topic classifier on hand-labelled boards and predict each post's topic from its keywords alone.

    Returns the ``topics`` table: ``site, post_id``, the board's ``topic``, whether the post was ``held_out`` of
    training, and the ``predicted`` topic. The model is saved to the next numbered directory under ``models``.
    """
    output = output or new_scratch_path(spark)
    listings, boards, stop_words = read_tables(
        spark, data_dir, "listings", "boards", "stop_words"
    )
    keyword_bags = topics.build_keyword_bags(listings, stop_words).join(
        boards.select("site", "topic"), "site", "left"
    )
    posts = materialize(
        keyword_bags.withColumn("held_out", F.col("post_id") % HOLD_OUT_EVERY == 0)
    )
    model = topics.train(posts.filter(F.col("topic").isNotNull() & ~F.col("held_out")))
    if model is not None:
        models_dir = Folder(spark, f"{output}/models")
        model.save(
            f"{models_dir.path}/{max(map(int, models_dir.children()), default=0) + 1}"
        )
    return upsert(topics.label(posts, model).drop("words"), f"{output}/topics", POST)


def label_posts(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Predict each post's topic with a saved model, without retraining.

    Returns ``site, post_id, predicted``.
    """
    keyword_bags = topics.build_keyword_bags(
        *read_tables(spark, data_dir, "listings", "stop_words")
    )
    return topics.label(keyword_bags, PipelineModel.load(model)).drop("words")


def hashtag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three hashtags for each untagged or held-out message so that it can be linked to trends.

    Returns ``tweet_id, rank, held_out, tag``. Suggestions are based on a message's words, never on its own tags.
    """
    texts = suggestions.get_first_texts(read_table(spark, data_dir, "tweets"))
    held_out = F.col("tweet_id") % HOLD_OUT_EVERY == 0
    is_tagged = F.concat(F.lit(" "), "text").contains(" #")
    messages = materialize(texts.withColumn("teaches", is_tagged & ~held_out))
    rules = materialize(suggestions.learn_rules(messages.filter("teaches")))
    suggested_tags = suggestions.suggest_tags(messages.filter(~F.col("teaches")), rules)
    return suggested_tags.select("tweet_id", "rank", held_out.alias("held_out"), "tag")


def tag_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-minute-ahead volume forecasts for frequent hashtags over the last half hour.

    Returns ``tag, minute_start, actual, forecast`` in deliveries per minute, for tags with at least 30 deliveries
    before the backtest period.
    """
    return forecast.backtest(read_table(spark, data_dir, "tweets"))


def title_issue_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the issues under discussion and label each post with its issue and that issue's keywords, if any.

    Returns ``site, post_id, issue, keywords``, and ``evidence``: the weight of the issue's words in the title.
    """
    listings, stop_words = read_tables(spark, data_dir, "listings", "stop_words")
    post_keywords = materialize(extract_post_keywords(listings, stop_words))
    issue_words = materialize(issues.discover_issues(post_keywords))
    assignments = issues.assign(post_keywords, issue_words).join(
        issues.describe_issues(issue_words), "issue"
    )
    posts = filter_valid_posts(listings).select(*POST).distinct()
    return posts.join(assignments, POST, "left").select(
        *POST, "issue", "keywords", "evidence"
    )


def keyword_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map keywords and hashtags to more frequent synonyms based on context similarity.

    Returns ``term, rank, synonym, similarity, same_stem`` for terms that occur in at least ten texts. The search is
    approximate and returns up to three synonyms per term.
    """
    listings, tweets, stop_words = read_tables(
        spark, data_dir, "listings", "tweets", "stop_words"
    )
    texts = (
        suggestions.get_first_texts(tweets)
        .select("text")
        .union(get_first_seen_posts(listings).select("title"))
    )
    return synonyms.find_synonyms(
        materialize(synonyms.compute_context_weights(texts, stop_words))
    )
