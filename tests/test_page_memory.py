"""Test that a Python worker's peak memory during page decoding stays close to the input batch size."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.odd_rows import BOARDS
from tests.support import (
    assert_rows_equal,
    at,
    append_input_file,
    write_input_tables,
    collect_rows,
    stored,
)
from wordtide.jobs import forum, pages
from wordtide.session import SHUFFLE_PARTITIONS_KEY

# Synthetic pages. Every seventh page is UTF-8, so the rows decoded in Python are not contiguous.
HTML = {n: f'<td class="sbj">{n} {"야구 결과" * (2000 + n)}' for n in range(700)}
CHARSETS = {n: "EUC-KR" if n % 7 else "UTF-8" for n in HTML}
KOREAN_SIZES = [
    len(html.encode("EUC-KR")) for n, html in HTML.items() if CHARSETS[n] == "EUC-KR"
]


@pytest.fixture
def pages_dir(tmp_path):
    raw_pages = [
        (n, "s1", at(n), 200, CHARSETS[n], html.encode(CHARSETS[n]))
        for n, html in HTML.items()
    ]
    return write_input_tables(tmp_path / "input", raw_pages=raw_pages, boards=BOARDS)


@pytest.fixture
def run_traced(spark, pages_dir, monkeypatch):
    """Return a function that runs a job on a single fresh Python worker and returns (result, peak worker bytes)."""
    # Spark reuses idle workers, but starts new ones when the environment changes.
    monkeypatch.setitem(spark.sparkContext.environment, "TRACED_INPUT", pages_dir)
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "1")

    @F.arrow_udf("long")
    def trace_memory(_: pa.Array) -> pa.Array:
        peak_bytes = pa.array(
            [tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()]
        )
        tracemalloc.start()
        return peak_bytes

    def get_peak_bytes():
        return collect_rows(
            session.range(1, numPartitions=1).select(trace_memory("id"))
        )[0][0]

    get_peak_bytes()
    return lambda job: (job(session, pages_dir), get_peak_bytes())


def test_pages_to_feed_does_not_buffer_decoded_batch(run_traced):
    feed_df, peak_bytes = run_traced(pages.pages_to_feed)
    assert_rows_equal(
        feed_df, [(n, 0, "s1", f"s1:::{html}") for n, html in HTML.items()]
    )
    assert max(KOREAN_SIZES) < peak_bytes < 2 * sum(KOREAN_SIZES)


def test_page_decode_does_not_buffer_decoded_batch(run_traced):
    decoded_df, peak_bytes = run_traced(pages.page_decode)
    assert_rows_equal(
        decoded_df, [(n, "s1", "clean", html) for n, html in HTML.items()]
    )
    assert max(KOREAN_SIZES) < peak_bytes < 2 * sum(KOREAN_SIZES)


@pytest.mark.parametrize(
    "job", [pages.page_decode, pages.pages_to_feed, forum.forum_keywords_raw_stream]
)
def test_worker_peak_memory_is_stable_when_input_doubles(run_traced, pages_dir, job):
    result_df, peak_bytes = run_traced(job)
    conf = result_df.sparkSession.conf
    # Read both files in a single task.
    conf.set("spark.sql.files.minPartitionNum", "1")
    append_input_file(
        pages_dir,
        "raw_pages",
        [(n + len(HTML), *page) for n, *page in stored(pages_dir, "raw_pages")],
    )
    _, second_peak_bytes = run_traced(job)
    assert max(KOREAN_SIZES) < peak_bytes <= second_peak_bytes < 1.1 * peak_bytes
    assert conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
