"""Test that models beat their baselines on held-out data and recover known patterns in small synthetic corpora."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    write_input_tables,
    make_poll,
    collect_rows,
    run_sql,
    stored,
    make_tweet,
)
from wordtide.jobs import learning
from wordtide.jobs.common_sql import FIRST_SEEN_POSTS
from wordtide.models.suggestions import learn_rules
from wordtide.models.synonyms import compute_context_weights, find_synonyms


def extract_tags(text):
    return {token for token in (text or "").split(" ") if token.startswith("#")}


def titles_to_listings(titles):
    return [
        row
        for i, title in enumerate(titles, 1)
        for row in make_poll("a", i, (i, title))
    ]


def test_classifier_beats_majority_baseline_and_saved_model_reproduces_predictions(
    spark, data_dir, output
):
    result_df = learning.title_topic_classifier(spark, data_dir, output)
    labelled_rows = collect_rows(
        result_df.filter("topic is not null"), "held_out", "topic", "predicted"
    )
    majority_topic = Counter(
        topic for held_out, topic, _ in labelled_rows if not held_out
    ).most_common(1)[0][0]
    test_rows = [row[1:] for row in labelled_rows if row[0]]
    assert len(test_rows) >= 200
    assert sum(topic != prediction for topic, prediction in test_rows) <= 0.7 * sum(
        topic != majority_topic for topic, _ in test_rows
    )
    relabelled_df = learning.label_posts(spark, data_dir, f"{output}/models/1")
    assert_rows_equal(
        relabelled_df, collect_rows(result_df, "site", "post_id", "predicted")
    )


def test_classifier_predicts_topic_for_every_edge_case_post(spark, odd_dir):
    result_df = learning.title_topic_classifier(spark, odd_dir)
    labels_sql = "SELECT site, post_id, topic, post_id % 5 = 0 FROM posts LEFT JOIN boards USING (site)"
    posts = run_sql(f"WITH {FIRST_SEEN_POSTS} {labels_sql}", odd_dir)
    assert_rows_equal(result_df.drop("predicted"), collect_rows(posts))
    assert set(collect_rows(result_df, "predicted")) <= {("cameras",), ("sport",)}


@pytest.mark.parametrize(("topic_of_a", "predicted"), [("cars", "cars"), (None, None)])
def test_held_out_posts_are_excluded_from_training(
    spark, tmp_path, topic_of_a, predicted
):
    boards = [("a", "listing", topic_of_a), ("b", "listing", "music")]
    input_dir = write_input_tables(
        tmp_path,
        boards=boards,
        listings=make_poll("a", 1, (1, None)) + make_poll("b", 2, (5, "tune")),
    )
    assert_rows_equal(
        learning.title_topic_classifier(spark, input_dir).select("predicted"),
        [(predicted,)] * 2,
    )


def test_suggestions_beat_popularity_baseline(spark, any_dir):
    texts = {
        row[0]: row[5]
        for row in sorted(
            stored(any_dir, "tweets"), key=lambda row: row[2], reverse=True
        )
    }
    actual_tags = {
        tweet_id: extract_tags(text)
        for tweet_id, text in texts.items()
        if text is not None
    }
    train_tag_counts = Counter(
        tag for tweet_id, tags in actual_tags.items() if tweet_id % 5 for tag in tags
    )
    suggestions = defaultdict(dict)
    for tweet_id, rank, held_out, tag in collect_rows(
        learning.hashtag_suggestions(spark, any_dir)
    ):
        assert held_out == (tweet_id % 5 == 0) and tag in train_tag_counts
        suggestions[tweet_id][tag] = rank
    assert set(suggestions) == {
        tweet_id
        for tweet_id, tags in actual_tags.items()
        if tweet_id % 5 == 0 or not tags
    }
    assert all(sorted(ranks.values()) == [1, 2, 3] for ranks in suggestions.values())

    test_ids = [tweet_id for tweet_id in suggestions if actual_tags[tweet_id]]
    if len(test_ids) >= 1000:
        popular_tags = {tag for tag, _ in train_tag_counts.most_common(3)}
        hits = sum(bool(actual_tags[i] & set(suggestions[i])) for i in test_ids)
        assert hits >= 1.2 * sum(bool(actual_tags[i] & popular_tags) for i in test_ids)


def test_suggestions_do_not_truncate_long_text(spark, tmp_path):
    long_text = " ".join(["rain", *(f"filler{i}" for i in range(500)), "#weather"])
    tweets = [
        make_tweet(5 * i + 1, 0, long_text if i < 30 else "news #daily")
        for i in range(70)
    ]
    input_dir = write_input_tables(
        tmp_path,
        tweets=[*tweets, make_tweet(0, 0, "rain #unseen"), make_tweet(2, 0, "")],
    )
    expected = [
        (0, 1, "#weather"),
        (0, 2, "#daily"),
        (2, 1, "#daily"),
        (2, 2, "#weather"),
    ]
    assert_rows_equal(
        learning.hashtag_suggestions(spark, input_dir).drop("held_out"), expected
    )


def test_forecast_beats_naive_baseline(spark, data_dir):
    arrivals = [
        (row[2].replace(second=0, microsecond=0), row[5])
        for row in stored(data_dir, "tweets")
    ]
    volumes = Counter(
        (tag, minute) for minute, text in arrivals for tag in extract_tags(text)
    )
    test_minutes = [
        max(minute for minute, _ in arrivals) - timedelta(minutes=lag)
        for lag in range(30, 0, -1)
    ]
    train_tag_counts = Counter(
        tag for tag, minute in volumes.elements() if minute < test_minutes[0]
    )
    result_df = learning.tag_volume_forecast(spark, data_dir)
    frequent_tags = [tag for tag, n in train_tag_counts.items() if n >= 30]
    assert_rows_equal(
        result_df.drop("forecast"),
        [
            (tag, minute, volumes[tag, minute])
            for tag in frequent_tags
            for minute in test_minutes
        ],
    )

    step = timedelta(minutes=1)
    values = [
        (actual, prediction, volumes[tag, minute - step])
        for tag, minute, actual, prediction in collect_rows(result_df)
    ]
    actual, forecast, baseline = np.log1p(values).T
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) <= 0.85 * np.linalg.norm(baseline - actual)


def test_forecast_has_no_target_leakage(spark, tmp_path):
    steady_tweets = [make_tweet(i, 17 * i, "#a #a") for i in range(250)] + [
        make_tweet(-1, -(10**8), "#a"),
        make_tweet(-2, 4260, None),
    ]

    def run_forecast(name, tweets):
        result_df = learning.tag_volume_forecast(
            spark, write_input_tables(tmp_path / name, tweets=tweets)
        )
        return [
            forecast
            for (forecast,) in collect_rows(
                result_df.orderBy("minute_start"), "forecast"
            )
        ]

    baseline, spiked = run_forecast("calm", steady_tweets), run_forecast(
        "spiked", steady_tweets + [make_tweet(999, 69 * 60, "#a")] * 500
    )
    assert (
        len(baseline) == 30
        and spiked[:-1] == pytest.approx(baseline[:-1])
        and spiked[-1] != pytest.approx(baseline[-1])
    )


def test_issue_discovery_recovers_synthetic_issues(spark, tmp_path):
    rng = random.Random(3)
    issue_keywords = [
        ["quake", "coast", "alert"],
        ["final", "goal", "cup"],
        ["렌즈", "출시", "가격"],
    ]
    noise_words = [f"w{i}" for i in range(200)]
    titles = [
        " ".join(
            [
                *issue_keywords[i % 3][: rng.choice([2, 3])],
                *rng.sample(noise_words, 3),
                "common",
            ]
        )
        for i in range(150)
    ]
    input_dir = write_input_tables(
        tmp_path, listings=titles_to_listings([*titles, None, "ㅋㅋ w1"])
    )
    rows = collect_rows(
        learning.title_issue_discovery(spark, input_dir), "post_id", "keywords"
    )
    keywords_by_post = {
        post_id: keywords and set(keywords.split()) for post_id, keywords in rows
    }
    assert keywords_by_post == {
        **{i + 1: set(issue_keywords[i % 3]) for i in range(150)},
        151: None,
        152: None,
    }


def test_discovered_issues_agree_with_topic_labels(spark, data_dir):
    topic_by_site = {
        site: topic for site, _, topic in stored(data_dir, "boards") if topic
    }
    topic_counts_by_issue = defaultdict(Counter)
    for site, issue in collect_rows(
        learning.title_issue_discovery(spark, data_dir), "site", "issue"
    ):
        if issue and site in topic_by_site:
            topic_counts_by_issue[issue][topic_by_site[site]] += 1
    assert len(topic_counts_by_issue) >= 20
    n_in_majority_topic = sum(
        max(counts.values()) for counts in topic_counts_by_issue.values()
    )
    assert n_in_majority_topic >= 0.8 * sum(
        counts.total() for counts in topic_counts_by_issue.values()
    )


def test_synonyms_recover_synthetic_slang_and_inflections(spark, tmp_path):
    rng = random.Random(5)
    synonym_groups = [
        [f"main{i}x", f"{i}slang", f"#Main{i}x", f"main{i}x는"] for i in "abcdefgh"
    ]

    def generate_text():
        i = rng.randrange(len(synonym_groups))
        left_context, right_context = (
            rng.sample([f"{side}{j}{i}ctx" for j in range(6)], 3) for side in "lr"
        )
        return " ".join(
            [
                *left_context,
                rng.choices(synonym_groups[i], [5, 2, 2, 2])[0],
                *right_context,
            ]
        )

    tweets = [make_tweet(i, 0, generate_text()) for i in range(1500)] + [
        make_tweet(-1, 0, None),
        make_tweet(-2, 0, ""),
    ]
    input_dir = write_input_tables(
        tmp_path,
        tweets=tweets,
        listings=titles_to_listings([generate_text() for _ in range(300)] + [None]),
    )
    top_synonyms = dict(
        collect_rows(
            learning.keyword_synonyms(spark, input_dir).filter("rank = 1"),
            "term",
            "synonym",
        )
    )
    expected = {
        variant: canonical
        for canonical, *variants in synonym_groups
        for variant in variants
    }
    assert {variant: top_synonyms.get(variant) for variant in expected} == expected


def test_learn_rules_uses_every_word_of_long_message(spark):
    long_text = " ".join(
        [*(f"w{i}" for i in range(700)), *(f"#t{i}" for i in range(400))]
    )
    rules_df = learn_rules(
        create_df(spark, "text string", [(long_text,), (long_text,)]), k=1, doubt=2
    )
    assert_rows_equal(
        rules_df, [(word, "#t0", 0.5) for word in ["", *(f"w{i}" for i in range(700))]]
    )


def test_rare_synonym_pair_is_found_among_frequent_terms(spark):
    shared_contexts = [(f"shared{i}", 3.0) for i in range(8)]
    frequent_terms = [
        (
            f"{i}crowd",
            1000 + i,
            [*shared_contexts, *((f"own{i}-{j}", 3.0) for j in range(3))],
        )
        for i in range(300)
    ]
    rare_terms = [
        (term, n, [*shared_contexts, *((f"rare{j}", 3.0) for j in range(3))])
        for term, n in [("ab", 11), ("yz", 10)]
    ]
    rows = [
        (term, n, *context)
        for term, n, contexts in frequent_terms + rare_terms
        for context in contexts
    ]
    synonyms_df = find_synonyms(
        spark.createDataFrame(
            rows, "term string, n_texts long, context string, weight double"
        )
    )
    assert collect_rows(synonyms_df.filter("term = 'yz' AND rank = 1"), "synonym") == [
        ("ab",)
    ]


def test_synonym_pairs_are_retained_with_more_terms_and_any_block_size(spark):
    contexts = [
        [*(f"shared{j}" for j in range(8)), *(f"own{i}-{j}" for j in range(3))]
        for i in range(200)
    ]
    rows = [
        (f"{i}crowd", 10 + i, context, 3.0)
        for i, term_contexts in enumerate(contexts)
        for context in term_contexts
    ]
    weights_df = spark.createDataFrame(
        rows, "term string, n_texts long, context string, weight double"
    )
    subset_pairs = collect_rows(
        find_synonyms(weights_df.filter("n_texts < 30"), k=200).drop("rank")
    )
    all_pairs = collect_rows(find_synonyms(weights_df, k=200))
    assert subset_pairs and set(subset_pairs) <= {
        (term, *rest) for term, _, *rest in all_pairs
    }
    assert len(all_pairs) >= 0.9 * 200 * 199 / 2
    assert_rows_equal(find_synonyms(weights_df, k=200, block_terms=16), all_pairs)


def test_context_window_is_applied_before_deduplication(spark):
    texts = [("a b b b b c d b",)] * 10 + [(f"other{i}",) for i in range(1000)]
    weights_df = compute_context_weights(
        create_df(spark, "text string", texts),
        create_df(spark, "stop_words", []),
        reach=2,
    )
    assert_rows_equal(
        weights_df.filter("term < context").select("term", "context"),
        map(tuple, ["ab", "bc", "bd", "cd"]),
    )
