"""Tests for search index maintenance and bulk delivery, using offline transports."""

import io
import json
from collections import Counter

import pandas as pd
import pytest

from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    write_input_tables,
    collect_rows,
    run_sql,
    get_reference_sql,
    stored,
    make_tweet,
)
from wordtide.jobs import index
from wordtide.plans.delivery import deliver
from wordtide.sinks.search_index import RECEIPT_SCHEMA, FolderIndex
from wordtide.sinks.tables import AppendTable
from wordtide.sinks.transports import BulkRequest, BulkClient, HttpTransport
from wordtide.sources.tables import stream_table
from wordtide.streaming.hashtags import HashtagFeed


def expected_outcome(body):
    try:
        return (
            "missing"
            if body is None
            else "delivered" if isinstance(json.loads(body), dict) else "invalid"
        )
    except ValueError:
        return "invalid"


def test_bulk_delivery_sends_valid_documents_once_and_dead_letters_the_rest(
    spark, any_dir, tmp_path
):
    documents = stored(any_dir, "index_docs")
    expected = [
        (
            doc_id,
            index_name,
            expected_outcome(body),
            body if expected_outcome(body) == "delivered" else None,
        )
        for doc_id, index_name, _, body in documents
    ]
    for _ in range(2):
        result_df = index.index_bulk_delivery(spark, any_dir, str(tmp_path))
    assert_rows_equal(result_df.drop("request_id"), expected)

    n_valid = sum(row[2] == "delivered" for row in expected)
    request_sizes = Counter(
        collect_rows(
            result_df.where("request_id is not null"), "request_id", "index_name"
        )
    )
    assert sum(request_sizes.values()) == n_valid and max(request_sizes.values()) <= 500
    assert len({request_id for request_id, _ in request_sizes}) == len(request_sizes)
    assert len(list((tmp_path / "receiver").iterdir())) == len(request_sizes)
    assert (
        spark.read.parquet(str(tmp_path / "dead_letters")).count()
        == len(documents) - n_valid
    )


def test_request_is_retried_until_it_succeeds():
    attempts = []

    def flaky_transport(request):
        attempts.append(request.request_id)
        if len(attempts) < 3:
            raise TimeoutError

    batch = pd.DataFrame({"index_name": ["a"], "id": ["1"], "body": ["{}"]})
    (receipts,) = BulkClient(flaky_transport, first_pause=0).deliver([batch])
    assert attempts == list(receipts["request_id"]) * 3


def test_job_fails_when_retries_are_exhausted(spark, output):
    def failing_transport(request):
        raise ConnectionError("service is down")

    with pytest.raises(Exception, match="service is down"):
        deliver(
            create_df(spark, "index_docs", [(1, "a", None, "{}")]),
            BulkClient(failing_transport, first_pause=0),
            output,
        )
    assert AppendTable(spark, f"{output}/receipts", RECEIPT_SCHEMA).is_new


def test_http_transport_sends_utf8_bulk_post_with_timeout():
    calls = []

    def fake_send(request, timeout):
        calls.append(
            (
                request.get_method(),
                request.full_url,
                request.get_header("Content-type"),
                timeout,
                request.data.decode(),
            )
        )
        return io.BytesIO(b'{"errors": false}')

    HttpTransport("http://search.invalid/", send=fake_send)(
        BulkRequest("keywords", (("7", '{"word":\n"야구"}'),))
    )
    payload = '{"index": {"_index": "keywords", "_id": "7"}}\n{"word": "야구"}\n'
    assert calls == [
        (
            "POST",
            "http://search.invalid/_bulk",
            "application/x-ndjson; charset=UTF-8",
            10,
            payload,
        )
    ]


def test_http_transport_raises_on_rejected_document():
    response_body = json.dumps(
        {
            "errors": True,
            "items": [
                {"index": {"_id": "1"}},
                {"index": {"_id": "2", "error": "full"}},
            ],
        }
    )
    transport = HttpTransport(
        "http://search.invalid",
        send=lambda request, timeout: io.StringIO(response_body),
    )
    with pytest.raises(OSError, match="refused 1 documents"):
        transport(BulkRequest("a", (("1", "{}"), ("2", "{}"))))


def test_stream_publishes_with_deterministic_document_ids(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "input", tweets=[make_tweet(1, 0, "#a #a")]
    )
    receiver = FolderIndex(spark, str(tmp_path / "receiver with spaces"))
    for _ in range(2):
        documents_df = HashtagFeed(spark, courier=BulkClient(receiver.transport)).run(
            stream_table(spark, input_dir, "tweets")
        )
    assert_rows_equal(
        receiver.documents().select("body"), collect_rows(documents_df, "doc")
    )


def test_upsert_is_idempotent(spark, odd_dir, output):
    index.keyword_index_upsert(spark, odd_dir, output)
    assert_matches_reference_sql(
        index.keyword_index_upsert(spark, odd_dir, output),
        "keyword_index_upsert",
        odd_dir,
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("reason").distinct(),
        [("unreadable",), ("no_site",)],
    )


def test_compaction_is_idempotent(spark, odd_dir, output):
    index.index_compaction(spark, odd_dir, output)
    compacted_df = index.index_compaction(spark, odd_dir, output)
    assert_matches_reference_sql(compacted_df, "index_compaction", odd_dir)

    removed_df = spark.read.parquet(f"{output}/removed")
    repair_sql = get_reference_sql("index_document_repair")
    parseable_doc_ids = run_sql(
        f"SELECT doc_id FROM ({repair_sql}) WHERE ok AND index_name = 'keywords'",
        odd_dir,
    )
    assert_tables_equal(
        compacted_df.select("doc_id").union(removed_df.select("doc_id")),
        parseable_doc_ids,
    )
    assert removed_df.where("reason = 'duplicate'").count() == sum(
        n - 1 for (n,) in collect_rows(compacted_df, "copies")
    )
