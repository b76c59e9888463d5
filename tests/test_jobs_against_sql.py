"""Compare jobs with their reference SQL, where available, on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest

from tests.support import assert_tables_equal, run_sql, get_reference_sql
from wordtide.cli import JOBS, get_required_options

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
JOBS_WITHOUT_SQL = [
    name
    for name, job in JOBS.items()
    if name not in JOBS_WITH_SQL and not get_required_options(job)
]
# Jobs that use a different code path when a skewed key has too many rows for one task.
TOKENIZING_JOBS = [
    "forum_keywords_from_pages",
    "forum_keywords_resume",
    "forum_keywords_feed_stream",
    "capped_forum_keywords",
    "keyword_funnel",
    "new_posts_stream",
    "trending_keywords_stream",
    "cross_source_echo_stream",
    "poll_marks",
    "poll_turnover",
    "poll_outages",
    "skipped_posts",
    "mark_blockers",
    "post_id_gaps",
    "title_history",
    "lateness_loss",
    "stream_silences",
    "sliding_tag_counts",
]


@pytest.fixture(scope="module")
def folders(data_root, data_dir, odd_dir, empty_dir):
    """Map dataset names to input directories. ``dirty`` uses the sample copy with injected nulls and duplicates, if any."""
    dirty_dir = f"{data_root}/odd" if Path(data_root, "odd").exists() else odd_dir
    return {
        "sample": data_dir,
        "dirty": dirty_dir,
        "odd": odd_dir,
        "empty": empty_dir,
        "split": odd_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, splitting_spark, folders):
    """Yield a result future for each selected test. Small jobs are mostly idle, so they run concurrently."""

    def run_job(name, tables):
        return JOBS[name](
            splitting_spark if tables == "split" else spark, folders[tables]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        *product(JOBS_WITH_SQL, ["sample", "dirty", "odd", "empty"]),
        *product(TOKENIZING_JOBS, ["split"]),
    ],
)
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(get_reference_sql(name), folders[tables])
    assert expected.num_rows > 0 or tables == "empty"
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0


@pytest.mark.parametrize("tables", ["dirty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_dirty_input_returns_rows(results, name, tables):
    assert results[name, tables].result().num_rows > 0
