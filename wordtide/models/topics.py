"""Classify posts by topic using naive Bayes over their keywords, trained on hand-labelled boards."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.keywords import keywords
from wordtide.operators.posts import POST, get_first_seen_posts


def build_keyword_bags(listings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``site, post_id, words`` for every post, including posts without keywords."""
    posts = get_first_seen_posts(listings).select(*POST, "title")
    bags = (
        keywords(posts, stop_words)
        .groupBy(*POST)
        .agg(F.collect_list("word").alias("words"))
    )
    return posts.join(bags, POST, "left").select(
        *POST, F.coalesce("words", F.array()).alias("words")
    )


def train(
    training_df: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.01
) -> PipelineModel | None:
    """Train a classifier on ``words, topic`` rows, or return None if there are none.

    Feature hashing keeps the model size fixed regardless of vocabulary size.
    """
    indexer = StringIndexer(inputCol="topic", outputCol="label").fit(training_df)
    if not indexer.labels:
        return None
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(smoothing=smoothing, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(training_df))


def label(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``predicted`` topic column based on each post's ``words``. It is null if there is no model."""
    if model is None:
        return posts.withColumn("predicted", F.lit(None).cast("string"))
    return model.transform(posts).select(*posts.columns, "predicted")
