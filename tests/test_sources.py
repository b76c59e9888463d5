"""Tests for batch and streaming reads of input tables with custom paths, layouts and formats."""

import os

import pytest

from tests.support import assert_rows_equal, at, create_df, make_tweet
from wordtide.settings import TABLE_FORMAT_KEY, TABLE_PATH_KEY
from wordtide.sources.tables import read_table, stream_table


def read_as_stream(spark, data_dir, name, file_format="parquet"):
    batches = []
    writer = stream_table(spark, data_dir, name, file_format).writeStream.trigger(
        availableNow=True
    )
    writer = writer.option("checkpointLocation", f"{data_dir}/checkpoint")
    writer.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.toArrow())
    ).start().awaitTermination()
    (arrow_table,) = batches
    return arrow_table


@pytest.fixture(params=[read_table, read_as_stream])
def read(request):
    return request.param


def write_file_with_mtime(path, content, mtime_offset):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (at(mtime_offset).timestamp(),) * 2)


def test_partitioned_table_returns_only_schema_columns(spark, tmp_path, read):
    tweets = [make_tweet(1, 0, "#a"), (2, None, at(86400), None, "en", None)]
    tweets_df = create_df(spark, "tweets", tweets).selectExpr(
        "*", "to_date(received_at) AS day"
    )
    tweets_df.write.partitionBy("day", "lang").parquet(str(tmp_path / "tweets.parquet"))
    assert_rows_equal(read(spark, str(tmp_path), "tweets"), tweets)


def test_session_config_overrides_table_path_and_format(spark, tmp_path, read):
    session, tweets, path = (
        spark.newSession(),
        [make_tweet(1, 0.5, "#a")],
        str(tmp_path / "landed"),
    )
    create_df(spark, "tweets", tweets).write.orc(path)
    session.conf.set(TABLE_FORMAT_KEY.format("tweets"), "orc")
    session.conf.set(TABLE_PATH_KEY.format("tweets"), path)
    assert_rows_equal(read(session, str(tmp_path), "tweets"), tweets)


def test_parses_board_poll_and_charset_from_page_file_path(spark, tmp_path, read):
    pages_dir = tmp_path / "raw_pages.files"
    euc_kr_body = "야구".encode("euc_kr")
    write_file_with_mtime(pages_dir / "s1" / "7.html", b"<html>", 1)
    write_file_with_mtime(pages_dir / "2024" / "m1" / "008.EUC-KR.html", euc_kr_body, 2)
    write_file_with_mtime(pages_dir / "m1" / "9.html.part", b"unfinished", 3)
    expected = [
        (7, "s1", at(1), 200, None, b"<html>"),
        (8, "m1", at(2), 200, "EUC-KR", euc_kr_body),
    ]
    assert_rows_equal(read(spark, str(tmp_path), "raw_pages", "files"), expected)


def test_line_ids_start_at_id_in_file_name(spark, tmp_path, read):
    # The invalid UTF-8 byte is synthetic test data.
    write_file_with_mtime(
        tmp_path / "feed_lines.files" / "0.txt", "한\r\n\nb".encode() + b"\xff\n", 1
    )
    write_file_with_mtime(tmp_path / "feed_lines.files" / "3.txt", b"no line end", 4)
    expected = [
        (0, at(1), "한"),
        (1, at(1), ""),
        (2, at(1), "b\ufffd"),
        (3, at(4), "no line end"),
    ]
    assert_rows_equal(read(spark, str(tmp_path), "feed_lines", "files"), expected)


def test_file_name_without_id_raises(spark, tmp_path):
    write_file_with_mtime(
        tmp_path / "raw_pages.files" / "s1" / "index.html", b"<html>", 0
    )
    with pytest.raises(Exception, match="no id in the name of .*index.html"):
        read_table(spark, str(tmp_path), "raw_pages", "files").toArrow()
