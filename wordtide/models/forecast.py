"""Forecast a hashtag's volume for the next minute from its last hour.

A single linear model is shared by all tags. Its features are a tag's mean log volume over several horizons, so it
learns how much of a recent spike persists and how quickly volume reverts to its longer-run level.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE, to_bucket_index, to_bucket_start
from wordtide.functions.hashtags import tags_of
from wordtide.operators import windows
from wordtide.scratch import materialize

HORIZONS = (1, 3, 10, 30, 60)

_LEVEL_COLUMNS = [f"level_{minutes}" for minutes in HORIZONS]
# Log volumes are summed as fixed-point integers so that they cancel exactly when they leave a horizon.
_FIXED_POINT_SCALE = 1_000_000


def backtest(
    tweets: DataFrame, test_minutes: int = 30, min_volume: int = 30
) -> DataFrame:
    """Return ``tag, minute_start, actual, forecast`` for the last full minutes, training only on earlier ones.

    Only tags whose total volume reached ``min_volume`` before the test period are included.
    """
    test_end = tweets.agg(F.max(to_bucket_index("received_at", MINUTE))).first()[0] or 0
    test_start = test_end - test_minutes
    volumes = count_tags_per_minute(tweets)
    training_volume = F.sum(F.when(F.col("minute") < test_start, F.col("volume")))
    frequent_tags = (
        volumes.groupBy("tag")
        .agg(training_volume.alias("before"))
        .filter(F.col("before") >= min_volume)
    )
    history = materialize(
        build_level_features(volumes.join(frequent_tags, "tag", "left_semi"))
    )
    weights = fit(history.filter(F.col("step") < test_start))

    test_steps = (
        history.select("tag")
        .distinct()
        .withColumn(
            "step", F.explode(F.sequence(F.lit(test_start), F.lit(test_end - 1)))
        )
    )
    test_df = (
        test_steps.withColumn("step", F.col("step").cast("long"))
        .join(history, ["tag", "step"], "left")
        .fillna(0)
    )
    minute_start = to_bucket_start(F.col("step"), MINUTE).alias("minute_start")
    return test_df.select(
        "tag", minute_start, "actual", predict(weights).alias("forecast")
    )


def count_tags_per_minute(tweets: DataFrame) -> DataFrame:
    """Return ``tag, minute, volume``: the number of deliveries per minute that contain each tag."""
    tags = tweets.select(
        F.explode(F.array_distinct(tags_of("text"))).alias("tag"), "received_at"
    )
    return tags.groupBy(
        "tag", to_bucket_index("received_at", MINUTE).alias("minute")
    ).agg(F.count("*").alias("volume"))


def build_level_features(volumes: DataFrame) -> DataFrame:
    """Return the ``actual`` volume and the mean log volume over each preceding horizon, per tag and minute ``step``.

    The output is sparse: minutes in which all of these are zero are omitted, so long inactive periods add no rows.
    """

    def build_span(offset: int, length: int, measure: str, value: Column) -> Column:
        start = F.col("minute") + offset
        values = (
            (value if name == measure else F.lit(0)).cast("long").alias(name)
            for name in ("actual", *_LEVEL_COLUMNS)
        )
        return F.struct(start.alias("start"), (start + length).alias("stop"), *values)

    log_volume = F.round(F.log1p("volume") * _FIXED_POINT_SCALE)
    horizon_spans = [
        build_span(1, minutes, name, log_volume)
        for minutes, name in zip(HORIZONS, _LEVEL_COLUMNS)
    ]
    spans = volumes.select(
        "tag",
        F.inline(F.array(build_span(0, 1, "actual", F.col("volume")), *horizon_spans)),
    )
    sums = windows.explode_spans(
        windows.sum_overlapping_spans(spans, ["tag"], ["actual", *_LEVEL_COLUMNS])
    )
    return sums.withColumns(
        {
            name: F.col(name) / (minutes * _FIXED_POINT_SCALE)
            for minutes, name in zip(HORIZONS, _LEVEL_COLUMNS)
        }
    )


def fit(history: DataFrame) -> list[float]:
    """Fit one weight per horizon. There is no intercept, so the omitted all-zero rows do not affect the fit."""
    if history.isEmpty():
        return [0.0] * len(HORIZONS)
    training_df = VectorAssembler(
        inputCols=_LEVEL_COLUMNS, outputCol="features"
    ).transform(history)
    model = LinearRegression(fitIntercept=False).fit(
        training_df.withColumn("label", F.log1p("actual"))
    )
    return model.coefficients.toArray().tolist()


def predict(weights: list[float]) -> Column:
    """Return the forecast volume for a row of ``build_level_features``."""
    return F.expm1(
        F.greatest(
            sum(weight * F.col(name) for weight, name in zip(weights, _LEVEL_COLUMNS)),
            F.lit(0.0),
        )
    )
