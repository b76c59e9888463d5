"""Tests for column expressions, using hand-computed cases and Python reference implementations."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import loops
from tests.odd_rows import marker_line, subject_line
from tests.support import at, create_df, collect_rows
from wordtide.functions import (
    charsets,
    clock,
    documents,
    hashtags,
    markup,
    strict_json,
    words,
)


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against an ``{input: expected}`` dict."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = create_df(spark, f"x {input_type}", [(case,) for case in cases])
        assert (
            dict(collect_rows(input_df.select("x", column_fn(F.col("x")).alias("y"))))
            == cases
        )

    return assert_cases


def test_tokenizer_drops_only_trailing_empty_tokens(check):
    check(
        words.tokens,
        {
            " a  b  ": ["", "a", "", "b"],
            "a\tb c\t": ["a\tb", "c\t"],
            "": None,
            "  ": None,
            None: None,
        },
    )


def test_noise_patterns_are_removed_in_order(check):
    cases = {
        "날씨ㅋㅋㅋ": "날씨",
        "사진.jpg": "사진",
        "a.JPG": "aJPG",
        "3.5": "35",
        "word,": "word,",
    }
    check(words.strip_noise, {**cases, "j.pg": "jpg", "jjpgpg": "jpg", "jㄷpg": ""})


def test_noise_patterns_do_not_match_across_tokens(check):
    check(
        lambda title: words.tokenize_and_clean(title, ["a b", "!"]),
        {"a b!": ["a", "b"]},
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    titles=st.lists(
        st.lists(st.sampled_from([*"ㄷ有無ㅠ?ㅋ. jpg", "jpg", "pg"])).map("".join),
        min_size=20,
    )
)
def test_tokenize_and_clean_matches_per_token_cleaning(spark, titles):
    input_df = create_df(spark, "title string", [(title,) for title in titles])
    cleaned_df = input_df.withColumn("pieces", words.tokenize_and_clean(F.col("title")))
    assert dict(collect_rows(cleaned_df)) == {
        title: [loops.clean(token) for token in title.split(" ")] for title in titles
    }


def test_tags_are_split_on_spaces_only(check):
    cases = {
        "#A #a #a": ["#A", "#a", "#a"],
        "# a#b": ["#"],
        "hi\n#a": [],
        "#a\n#b": ["#a\n#b"],
        "＃a": [],
        None: None,
    }
    check(hashtags.tags_of, cases)


def test_tag_word_removes_all_hash_signs(check):
    check(hashtags.tag_word, {"##x#y,": "xy,", "#": ""})


def test_fold_tag_normalizes_spelling_variants(check):
    check(hashtags.fold_tag, {"#Café!": "café", "#한_1🔥": "한_1", "#!": ""})


def test_parses_subject_lines(check):
    id_cases = {
        subject_line(101, "t"): 101,
        subject_line("-07", "t"): -7,
        subject_line("abc", "t"): None,
        "<td>": None,
    }
    check(lambda line: markup.post_number(markup.extract_subject_id(line)), id_cases)
    title_cases = {
        subject_line(1, " a &gt; b"): " a &gt; b",
        subject_line(1, "canon > nikon"): "can",
    }
    check(markup.subject_title, {**title_cases, "a>b>c": "", "a>b": None})


def test_parses_marker_lines(check):
    check(markup.DEFAULT_MARKUP.marker_id, {marker_line(8): "8", marker_line(""): ""})
    check(
        markup.DEFAULT_MARKUP.strip,
        {"\t<strong>a <b>b</strong>": "\ta <b>b", "</st<strong>rong>": ""},
    )


def test_post_number_accepts_only_ascii_integers_up_to_18_digits(check):
    check(
        markup.post_number,
        {
            "+5": 5,
            "9" * 18: 10**18 - 1,
            "1" * 19: None,
            " 12": None,
            "12\n": None,
            "１２": None,
        },
    )


def test_page_title_uses_first_title_element(check):
    check(
        markup.page_title,
        {
            "</title><title>a\n<title>b</title>c</title>": "a\n<title>b",
            "<title>open": "",
        },
    )


# The malformed input in the next two tests is synthetic.
def test_truncated_character_decodes_to_single_replacement_character(check):
    truncated_utf8 = "가".encode()[:-1]
    truncated_euc_kr = "가".encode("euc_kr")[:-1]
    check(
        lambda body: charsets.decode(body, F.lit(None).cast("string")),
        {truncated_utf8 + b"<\xff": "�<�"},
        "binary",
    )
    cases = {
        truncated_euc_kr + b"<": "�<",
        "가".encode("euc_kr") + b"\xff": "가�",
        b"": "",
        None: None,
    }
    check(lambda body: charsets.decode(body, F.lit("euc-KR")), cases, "binary")


def test_parse_object_accepts_only_single_valid_json_object(check):
    valid = [
        "{}",
        ' {"a":\n[1, {"b": null}]} ',
        '{"a":1,"a":2}',
        '{"a":"\\u00e9"}',
        '{"_seal":"mine"}',
    ]
    invalid = [
        "",
        "null",
        "5",
        "[]",
        "[{}]",
        "{}x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_seal":0}]',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += [
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":"\\q"}',
        '{"a":"b"c"}',
        '{"a":1',
        '{"a":1}//',
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    check(lambda text: strict_json.parse_object(text).isNotNull(), cases)


def test_time_buckets_are_aligned_before_and_after_epoch(check):
    epoch_offset = -at(0).timestamp()
    check(
        lambda t: clock.to_bucket_index(t, 2),
        {at(epoch_offset - 0.5): -1, at(epoch_offset): 0, at(epoch_offset + 2): 1},
        "timestamp",
    )


def test_timestamp_formatting_ignores_session_time_zone(check):
    utc_cases = {at(3.5009): "2024-01-01T00:00:03.500+0000"}
    check(
        lambda t: clock.stamp(t, documents.KEYWORDS_INDEX.time_pattern),
        utc_cases,
        "timestamp",
    )
    seoul_cases = {at(3.5): "20240101T090003.500+0900"}
    check(
        lambda t: clock.stamp(t, documents.HASHTAGS_INDEX.time_pattern, "Asia/Seoul"),
        seoul_cases,
        "timestamp",
    )


def test_timestamp_formatting_when_target_zone_is_session_time_zone(check):
    cases = {at(3.5009): "20240101T054503.500+0545"}
    check(
        lambda t: clock.stamp(
            t, documents.HASHTAGS_INDEX.time_pattern, "Asia/Kathmandu"
        ),
        cases,
        "timestamp",
    )


def test_documents_are_json_escaped(check):
    word = '"야구"\\\n'
    document = json.dumps(
        {"@timestamp": "t", "word": word, "number": "7"},
        ensure_ascii=False,
        separators=",:",
    )
    check(
        lambda text: documents.to_document(F.lit("t"), text, F.lit(7)), {word: document}
    )


def test_hangul_filler_decodes_as_regular_character(check):
    cases = {
        b"<b>\xa4\xd4\xbe\xdf\xb1\xb8 \xb0\xe1\xb0\xfa</b>": "<b>\u3164야구 결과</b>",
        b"a\xa4\xd4</b>": "a\u3164</b>",
        b"\xa4\xd4\xa4\xa1\xa4\xbf\xa4\xd4": "\u3164ㄱㅏ\u3164",
        # Here the filler's byte sequence (A4 D4) spans a character boundary, so it is not a filler.
        b"\xb0\xa4\xd4\xa1": "갇棹",
        b"\xff\xa4\xd4\xb0": "\ufffd\u3164\ufffd",
    }
    check(lambda body: charsets.decode(body, F.lit("EUC-KR")), cases, "binary")
