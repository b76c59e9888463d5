"""Compare the generic operators with brute-force implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, create_df, collect_rows, make_tweet
from wordtide.operators import windows
from wordtide.operators.blocks import plan_skew_blocks
from wordtide.operators.cooccurrence import find_frequent_itemsets, pair_counts
from wordtide.operators.graphs import basket_pagerank, connected_components
from wordtide.operators.ranges import count_nearby, prefilter_nearby
from wordtide.operators.running import running_before
from wordtide.operators.windows import Sliding
from wordtide.plans.trending import rank_tag_counts, count_tags_per_pane
from wordtide.settings import ROWS_PER_TASK_KEY


@pytest.fixture
def rng():
    return random.Random(11)


def session_with_rows_per_task(spark, rows_per_task):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_KEY, str(rows_per_task))
    return session


def create_basket_items_df(spark, baskets):
    return create_df(
        spark,
        "basket long, item string",
        [(i, item) for i, items in enumerate(baskets) for item in items],
    )


def random_baskets(rng):
    items = [f"{letter}{digit}" for letter in "a한ｚ😀" for digit in range(10)]
    return [
        {"hot", *rng.sample(items, rng.choice([0, 1, 2, 2, 3, 4, 9, 14]))}
        for _ in range(50)
    ] + [{"alone"}]


def test_skew_blocks_are_ordered_and_balanced_despite_outliers(spark):
    positions = [-(2**63), *range(3200), 2**62, 2**62 + 1, 2**63 - 1]
    df = create_df(
        session_with_rows_per_task(spark, 160), "x long", [(x,) for x in positions]
    )
    blocks = [
        block
        for _, block in sorted(
            collect_rows(df.withColumn("block", plan_skew_blocks(df, [], "x")))
        )
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) <= 160


def test_skew_blocks_split_only_hot_keys(spark):
    rows = [
        ("hot" if i % 3 == 0 else f"key{i % 200}", f"#same_long_start_{i}")
        for i in range(6000)
    ]
    df = create_df(
        session_with_rows_per_task(spark, 160), "key string, tag string", rows
    )
    block_sizes = Counter(
        collect_rows(
            df.select("key", plan_skew_blocks(df, ["key"], "tag").alias("block"))
        )
    )
    assert max(block_sizes.values()) <= 160
    assert {
        key for key, n in Counter(key for key, _ in block_sizes).items() if n > 1
    } == {"hot"}
    assert plan_skew_blocks(df.filter("key != 'hot'"), ["key"], "tag") is None


def test_running_aggregates_match_brute_force(any_spark, rng):
    rows = [
        (rng.choice("hhhab"), i, rng.choice([None, rng.randint(-9, 99)]))
        for i in range(400)
    ]
    expected, prior_values = [], defaultdict(list)
    for key, i, value in rows:
        expected.append(
            (
                key,
                i,
                value,
                sum(prior_values[key]) if prior_values[key] else None,
                max(prior_values[key], default=None),
            )
        )
        prior_values[key] += [value] * (value is not None)
    df = create_df(any_spark, "key string, i long, value long", rows)
    block = plan_skew_blocks(df, ["key"], "i")
    value = F.col("value")
    assert_rows_equal(
        running_before(
            df, ["key"], "i", block, total=(F.sum, value), top=(F.max, value)
        ),
        expected,
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    panes=st.lists(
        st.tuples(
            st.integers(-25, 25), st.sampled_from("abcdefｚ😀"), st.integers(1, 3)
        ),
        min_size=30,
    ),
    lengths=st.sets(st.integers(1, 20), min_size=1, max_size=2),
)
def test_window_top_k_and_distinct_counts_match_brute_force(spark, panes, lengths):
    counts = defaultdict(Counter)
    for pane, tag, n in panes:
        for length in lengths:
            for step in range(pane + 1, pane + length + 1):
                counts[step, length][tag] += n
    spans = windows.count_spans(
        create_df(spark, "pane long, tag string, n long", panes),
        Sliding(tuple(lengths), 1),
    )
    expected = [
        (*window, rank, tag, tag_counts[tag])
        for window, tag_counts in counts.items()
        for rank, tag in enumerate(
            sorted(sorted(tag_counts), key=tag_counts.get, reverse=True)[:2], 1
        )
    ]
    assert_rows_equal(windows.leaders(spans, 2), expected)
    assert_rows_equal(
        windows.leaders(spans, 2, steps=range(-1, 3)),
        [row for row in expected if -1 <= row[0] < 3],
    )
    assert_rows_equal(
        windows.count_distinct_keys(spans),
        [(*window, len(tag_counts)) for window, tag_counts in counts.items()],
    )


@pytest.mark.parametrize(
    "centre", [0, -int(at(0).timestamp())], ids=["in 2024", "around the epoch"]
)
def test_tag_ranks_match_brute_force_with_burst_nulls_and_duplicates(
    any_spark, rng, centre
):
    # Synthetic messages.
    tokens = [
        "#",
        "",
        "plain",
        *(f"#{letter}{digit}" for letter in "aAｚ😀" for digit in range(6)),
    ]
    seconds = [
        centre + rng.choice([7, rng.randint(-130, 130), rng.randint(-130, 130)])
        for _ in range(150)
    ]
    messages = [(second, " ".join(rng.choices(tokens, k=3))) for second in seconds]
    tweets = [
        make_tweet(tweet_id, *message) for tweet_id, message in enumerate(messages)
    ]
    ignored_tweets = [
        make_tweet(200, centre, None),
        make_tweet(201, centre, ""),
        (202, None, at(centre), 1, "ko", "#undated"),
    ]

    counts = defaultdict(Counter)
    for second, text in messages + messages[:20]:
        for length in (10, 60):
            for end in range(second // 2 * 2 + 2, second + length + 1, 2):
                counts[length, at(end)].update(
                    token for token in text.split(" ") if token.startswith("#")
                )
    expected = [
        (*window, tag, tag_counts[tag], rank)
        for window, tag_counts in counts.items()
        for rank, tag in enumerate(
            sorted(sorted(tag_counts), key=tag_counts.get, reverse=True), 1
        )
    ]
    panes_df = count_tags_per_pane(
        create_df(any_spark, "tweets", tweets + tweets[:20] + ignored_tweets), "ts"
    )
    assert_rows_equal(rank_tag_counts(panes_df), expected)


@pytest.mark.parametrize(
    ("lengths", "slide"), [((5,), 2), ((), 2), ((0,), 2), ((4,), 0)]
)
def test_window_lengths_must_be_positive_multiples_of_slide(lengths, slide):
    with pytest.raises(ValueError):
        Sliding(lengths, slide)


def test_nearby_counts_match_range_join(any_spark, rng):
    probes = [(i, rng.choice("hhab"), at(rng.randint(0, 60))) for i in range(80)]
    events = [
        (rng.choice("hhhac"), at(rng.randint(0, 60)), rng.randint(1, 3))
        for _ in range(200)
    ]
    probes_df = create_df(any_spark, "id long, key string, at timestamp", probes)
    events_df = create_df(any_spark, "key string, at timestamp, n long", events)
    expected = [
        (
            i,
            key,
            time,
            sum(
                n
                for k, t, n in events
                if k == key and abs((t - time).total_seconds()) <= 5
            ),
        )
        for i, key, time in probes
    ]
    assert_rows_equal(count_nearby(probes_df, events_df, "key", 5), expected)
    assert (
        {row[:3] for row in expected if row[3]}
        <= set(collect_rows(prefilter_nearby(probes_df, events_df, "key", 5)))
        < set(probes)
    )


@pytest.mark.parametrize("narrow", [1, 4, 32])
def test_pair_counts_are_independent_of_basket_size_threshold(spark, rng, narrow):
    baskets = random_baskets(rng)
    baskets += [
        *rng.choices(baskets, k=30),
        *({*basket, f"own{i}"} for i, basket in enumerate(baskets[:20])),
    ]
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = pair_counts(
        create_basket_items_df(spark, baskets), narrow=narrow
    ).select("item", "other", "n_both")
    assert_rows_equal(pairs_df, [(*pair, n) for pair, n in expected.items() if n >= 2])


def test_large_basket_is_counted_without_pair_expansion(spark):
    items = [f"t{i:06d}" for i in range(100_000)]
    small_baskets = [items[i : i + 2] for i in range(0, len(items), 2)]
    pairs_df = pair_counts(create_basket_items_df(spark, [items, *small_baskets]))
    assert_rows_equal(
        pairs_df.select("item", "other", "n_both"),
        [(*pair, 2) for pair in small_baskets],
    )


def test_identical_large_baskets_are_expanded_once(spark):
    basket_items_df = spark.range(2000 * 500).select(
        (F.col("id") % 2000).alias("basket"), F.expr("id div 2000 AS item")
    )
    assert_rows_equal(
        pair_counts(basket_items_df).groupBy("n_both").count(), [(2000, 500 * 499 // 2)]
    )


def test_frequent_itemsets_match_brute_force(spark, rng):
    baskets = random_baskets(rng)
    baskets.append(set().union(*baskets))
    expected = Counter(
        items
        for basket in baskets
        for n in (2, 3, 4)
        for items in combinations(sorted(basket), n)
    )
    itemsets_df = find_frequent_itemsets(
        create_basket_items_df(spark, baskets), 4, 4
    ).select(F.array_join("items", " "), "n")
    assert_rows_equal(
        itemsets_df, [(" ".join(items), n) for items, n in expected.items() if n >= 4]
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, rng):
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1099, i) for i in range(1000, 1099)),
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
    ]
    components_df = connected_components(
        create_df(spark, "item long, other long", edges)
    )
    assert_rows_equal(
        components_df,
        [
            (item, item // 1000 * 1000)
            for item in {item for edge in edges for item in edge}
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_basket_pagerank_matches_edge_list_pagerank(spark, rng, broadcast_bytes):
    baskets = random_baskets(rng)
    edges = [(a, b) for basket in baskets for a in basket for b in basket if a != b]
    strength = Counter(a for a, _ in edges)
    scores = dict.fromkeys(strength, 1.0)
    for _ in range(6):
        scores = {
            item: 0.15
            + 0.85 * sum(scores[b] / strength[b] for a, b in edges if a == item)
            for item in scores
        }
    ranked_df = basket_pagerank(
        create_basket_items_df(spark, baskets), 6, broadcast_bytes=broadcast_bytes
    )
    assert dict(collect_rows(ranked_df, "item", "strength")) == strength
    assert dict(collect_rows(ranked_df, "item", "score")) == pytest.approx(
        scores, rel=1e-12
    )
