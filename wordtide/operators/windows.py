"""Sliding-window counts and leaderboards that do not copy each row into each of its windows.

Time is cut into *panes* as long as the slide, and windows are numbered by the *step* at which they end, so
pane ``p`` lies in windows ``p + 1`` to ``p + length / slide``. A key's count changes only when one of its
panes enters or leaves. It is therefore kept as *spans*: rows that give one count for all windows from step
``start`` up to, but not including, ``stop``. Spans are ranked and totalled as they are, and only what is
left is unfolded into windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import to_bucket_index, to_bucket_start
from wordtide.operators.blocks import plan_skew_blocks
from wordtide.operators.ranking import top_k
from wordtide.operators.running import running_before
from wordtide.session import get_shuffle_partitions

# Sorts compare a prefix of their first key before anything else, so the most varied key always comes first.
WINDOW_KEYS = ["step", "length_s"]

_SPAN_KEYS = ["start", "stop", "length_s"]
_CELL_KEYS = ["cell", "length_s"]
_BLOCK_STEPS = 1800
_CELL_STEPS = 6
# So many windows are ranked in one sort. More of them cut fewer spans, but each takes a running count of its own.
_RANKED_STEPS = 30


@dataclass(frozen=True)
class Sliding:
    """Window lengths that share a slide, all in seconds."""

    lengths: tuple[int, ...] = (10, 60)
    slide: int = 2

    def __post_init__(self) -> None:
        if (
            self.slide <= 0
            or not self.lengths
            or any(length <= 0 or length % self.slide for length in self.lengths)
        ):
            raise ValueError("window lengths must be positive multiples of the slide")

    @property
    def depth(self) -> int:
        """How many panes the longest window holds."""
        return max(self.lengths) // self.slide

    def pane(self, time: Column | str) -> Column:
        return to_bucket_index(time, self.slide).alias("pane")

    def window_end(self) -> Column:
        return to_bucket_start(F.col("step"), self.slide).alias("window_end")

    def each_length(self) -> Column:
        return F.explode(F.lit(sorted(set(self.lengths))))

    def reach(self, panes: DataFrame) -> DataFrame:
        """Replace ``pane`` by a row per ``length_s`` with the span of the windows that hold the pane."""
        start = F.col("pane") + 1
        stop = start + (F.col("length_s") / self.slide).cast("long")
        lengths = panes.withColumn("length_s", self.each_length())
        return lengths.withColumns({"start": start, "stop": stop}).drop("pane")


def get_window_end_steps(panes: DataFrame) -> range:
    """The steps from the end of the oldest ``pane`` to the end of the newest, computed at once."""
    oldest, newest = panes.agg(F.min("pane"), F.max("pane")).first()
    return range(0) if oldest is None else range(oldest + 1, newest + 2)


def sum_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], counts: Sequence[str] = ("n",)
) -> DataFrame:
    """Sum a key's overlapping spans into disjoint ones, leaving out the stretches where nothing counts.

    Time is cut into blocks first, so that a key which is always present still spreads over many tasks.
    """

    def change(step: str, sign: int) -> Column:
        return F.struct(
            F.col(step).alias("start"),
            *((sign * F.col(count)).alias(count) for count in counts),
        )

    timeline = Window.partitionBy(*keys, "cell").orderBy("start")
    so_far = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (
        _split_spans(spans, _BLOCK_STEPS)
        .repartition(*keys, "cell")
        .select(
            *keys, "cell", F.inline(F.array(change("start", 1), change("stop", -1)))
        )
        .select(
            *keys,
            "start",
            F.lead("start").over(timeline).alias("stop"),
            *(F.sum(count).over(so_far).alias(count) for count in counts),
        )
    )
    return levels.filter(
        (F.col("start") < F.col("stop")) & (sum(F.col(count) for count in counts) > 0)
    )


def count_spans(
    pane_counts: DataFrame, sliding: Sliding, key: str = "tag"
) -> DataFrame:
    """From ``pane, key, n`` to the spans of every window length."""
    return sum_overlapping_spans(sliding.reach(pane_counts), [key, "length_s"])


def presence_spans(
    panes: DataFrame, sliding: Sliding, keys: Sequence[str]
) -> DataFrame:
    """From ``pane`` and keys to disjoint spans of the windows that hold each key, at half the cost of counting."""
    next_start = F.lead("start").over(
        Window.partitionBy(*keys, "length_s", "cell").orderBy("start", "stop")
    )
    spans = _split_spans(sliding.reach(panes), _BLOCK_STEPS).withColumn(
        "stop", F.least("stop", next_start)
    )
    return spans.filter(F.col("start") < F.col("stop")).select(*_SPAN_KEYS, *keys)


def distinct_count_spans(
    panes: DataFrame, sliding: Sliding, key: str, member: str
) -> DataFrame:
    """From ``pane, key, member`` to spans whose ``n`` is the exact number of a key's distinct members."""
    present = presence_spans(
        panes.select("pane", key, member).distinct(), sliding, [member, key]
    )
    return sum_overlapping_spans(
        present.groupBy(*_SPAN_KEYS, key).agg(F.count("*").alias("n")),
        [key, "length_s"],
    )


def explode_spans(spans: DataFrame) -> DataFrame:
    """Replace each span by one row per ``step``."""
    return spans.withColumn(
        "step", F.explode(F.sequence("start", F.col("stop") - 1))
    ).drop("start", "stop")


def ranks(spans: DataFrame, key: str = "tag") -> DataFrame:
    """``step, length_s, rank, key, n`` for all keys of each window, from spans that are cheap to read again.

    The spans of a cell of windows are sorted once, by count and then by key. A span's rank at a step is the number
    of spans up to it that cover the step, so unfolded rows are neither shuffled nor sorted. A cell too large for
    one task is ranked in blocks, each of which continues from those before it.
    """
    cells = _split_spans(spans, _RANKED_STEPS)
    group = _CELL_KEYS
    block = plan_skew_blocks(cells, _CELL_KEYS, F.struct(-F.col("n"), key))
    if block is not None:
        cells = cells.withColumn("block", block)
        group = ["block", *_CELL_KEYS]

    order = [F.desc("n"), key]
    so_far = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Sorting first keeps the counts' inputs, a column for each step, out of the shuffle and the sort.
    in_order = cells.repartition(*group).sortWithinPartitions(*group, *order)
    ranked = in_order.withColumn(
        "ranks", F.array(*(count.over(so_far) for count in _covering_counts()))
    )
    place = F.pmod("step", F.lit(_RANKED_STEPS))
    rank = F.col("ranks")[place]
    if block is not None:
        ranked = ranked.join(_compute_block_rank_offsets(cells), group, "left")
        rank += F.coalesce(F.col("ahead")[place], F.lit(0))
    return explode_spans(ranked).select(*WINDOW_KEYS, rank.alias("rank"), key, "n")


def leaders(
    spans: DataFrame, k: int, key: str = "tag", steps: range | None = None
) -> DataFrame:
    """``step, length_s, rank, key, n`` for each window's top ``k``, ties going to the smaller key.

    A key that ``k`` others beat over the very same span leads in none of its windows. Applied to whole spans
    and again to short cells of them, this leaves a number of candidates that does not grow with the data.
    """
    order = [F.desc("n"), key]
    spans = top_k(
        _split_spans(
            top_k(_clip_spans(spans, steps), _SPAN_KEYS, order, k), _CELL_STEPS
        ),
        _SPAN_KEYS,
        order,
        k,
    )
    return top_k(explode_spans(spans), WINDOW_KEYS, order, k).select(
        *WINDOW_KEYS, "rank", key, "n"
    )


def top_tags_at_steps(
    panes: DataFrame, sliding: Sliding, steps: range, k: int
) -> DataFrame:
    """``leaders`` with ``n_tags``, summed straight from the panes: the short way for a live stream's few steps.

    Tags are ranked within hashed groups first, so that only ``k`` rows of each meet in a window's last task.
    """
    order = [F.desc("n"), "tag"]
    group = Window.partitionBy("group", *WINDOW_KEYS)
    window = Window.partitionBy(*WINDOW_KEYS)
    # An array is not spelled out in generated code, which can thus be used again for the next steps.
    at_steps = panes.withColumn(
        "step", F.explode(F.lit(list(steps)).cast("array<long>"))
    )
    seconds_back = (F.col("step") - F.col("pane")) * sliding.slide
    return (
        at_steps.withColumn("length_s", sliding.each_length())
        .filter(seconds_back.between(1, F.col("length_s")))
        .withColumn(
            "group",
            F.pmod(
                F.xxhash64("tag"), F.lit(get_shuffle_partitions(panes.sparkSession))
            ),
        )
        .repartition("group")
        .groupBy("group", *WINDOW_KEYS, "tag")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "place": F.row_number().over(group.orderBy(*order)),
                "n_tags": F.count("*").over(group),
            }
        )
        .filter(F.col("place") <= k)
        .withColumn(
            "n_tags", F.sum(F.when(F.col("place") == 1, F.col("n_tags"))).over(window)
        )
        .transform(top_k, WINDOW_KEYS, order, k)
    )


def count_distinct_keys(spans: DataFrame, steps: range | None = None) -> DataFrame:
    """``step, length_s, n_tags``: the number of distinct keys in each window that has any."""
    sizes = _clip_spans(spans, steps).groupBy(*_SPAN_KEYS).count()
    return (
        explode_spans(sizes).groupBy(*WINDOW_KEYS).agg(F.sum("count").alias("n_tags"))
    )


def _covering_counts() -> list[Column]:
    """For each step of a ranked cell, the aggregate that counts the spans which cover it."""
    steps = (F.col("cell") * _RANKED_STEPS + place for place in range(_RANKED_STEPS))
    return [
        F.sum(step.between(F.col("start"), F.col("stop") - 1).cast("int"))
        for step in steps
    ]


def _compute_block_rank_offsets(cells: DataFrame) -> DataFrame:
    """For each block of a cell, how many keys the earlier blocks have ``ahead`` of it at each of the cell's steps."""
    counts = {f"at_{place}": count for place, count in enumerate(_covering_counts())}
    sizes = cells.groupBy("block", *_CELL_KEYS).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    ahead = running_before(
        sizes,
        _CELL_KEYS,
        "block",
        None,
        **{name: (F.sum, F.col(name)) for name in counts},
    )
    return ahead.select("block", *_CELL_KEYS, F.array(*counts).alias("ahead"))


def _clip_spans(spans: DataFrame, steps: range | None) -> DataFrame:
    if steps is None:
        return spans
    bounds = {
        "start": F.greatest("start", F.lit(steps.start)),
        "stop": F.least("stop", F.lit(steps.stop)),
    }
    return spans.withColumns(bounds).filter(F.col("start") < F.col("stop"))


def _split_spans(spans: DataFrame, steps: int) -> DataFrame:
    """Split spans at every multiple of ``steps``, numbering the stretches between as ``cell``."""
    cells = F.sequence(
        F.floor(F.col("start") / steps), F.floor((F.col("stop") - 1) / steps)
    )
    edge = F.col("cell") * steps
    bounds = {"start": F.greatest("start", edge), "stop": F.least("stop", edge + steps)}
    return spans.withColumn("cell", F.explode(cells)).withColumns(bounds)
