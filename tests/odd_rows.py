"""Small input tables with many edge cases. All data, including the corrupt records, is synthetic.

IDs, timestamps and words are drawn from narrow ranges so that ties, boundary values and duplicates are common.
"""

import json
import random

from tests.support import at

WORDS = [
    "렌즈",
    "렌즈ㅋㅋ",
    "Lens",
    "lens",
    "lens!",
    "야구",
    '"야구"',
    "사진.jpg",
    "j.pg",
    "jㄷpg",
    "jjpgpg",
    "오늘",
    "오늘?",
    "vs",
    "VS",
    ",",
    "..",
    "",
    "有",
    "a\\b",
    "a\tb",
    "x　y",
    "ｚ",
    "😀",
    "3.5",
    "a:::b",
    ">",
    "&amp;",
]
TAGS = [
    "#lens",
    "#Lens",
    "#lens!",
    "#렌즈",
    "#야구",
    "#",
    "##",
    "#a#b",
    "#ｚ",
    "#😀",
    "#café",
    "#café",
    '#"q"',
    "#a\n#b",
    "\t#no",
    "＃no",
    "#vs",
    "#x_1",
]
BAD_IDS = ["abc", "", "1 2", "１２", "1" * 19, "0", "-4", "+7", "007"]
HIGH_WATER_MARKS = [("l1", 9), ("l1", 3), ("l2", None), ("l3", -5), ("gone", 4)]
BOARDS = [
    ("s1", "subject", "cameras"),
    ("s2", "subject", None),
    ("m1", "marker", "sport"),
    ("m2", "marker", "sport"),
    ("l1", "listing", "cameras"),
    ("l2", "listing", "sport"),
    ("idle", "subject", "money"),
]


def subject_line(post_id, title):
    return f'<td class="sbj"><a href="/v?id=talk&amp;no={post_id}">{title}</a></td>'


def marker_line(post_id):
    return f'<a href="/v?mbsC=bullpen2&mbsIdx={post_id}&cpage=1">'


def generate_edge_case_tables(seed=7):
    """Return the generated rows, keyed by table name."""
    rng = random.Random(seed)
    board_pages = _generate_board_pages(rng)
    return {
        "tweets": _shuffle_with_duplicates(rng, _generate_tweets(rng)),
        "tweet_lines": _generate_tweet_lines(rng),
        "boards": BOARDS,
        "board_pages": _shuffle_with_duplicates(rng, board_pages),
        "raw_pages": _shuffle_with_duplicates(
            rng, [_encode_page(rng, page) for page in board_pages]
        ),
        "feed_lines": _generate_feed_lines(rng),
        "listings": _shuffle_with_duplicates(rng, _generate_listings(rng)),
        "saved_marks": [(site, mark, at(0)) for site, mark in HIGH_WATER_MARKS],
        "index_docs": _generate_index_docs(rng),
        "stop_words": [
            (word,)
            for word in ["오늘", "오늘", "vs", None, " 야구", "ㅋㅋ", "", "never"]
        ],
        "track_terms": [
            ("a", "LENS"),
            ("a", "#lens"),
            ("a", "야구"),
            ("b", "야구"),
            ("b", "x_1"),
        ]
        + [("c", term) for term in [None, "", "#", "##vs", "a b"]],
        "pages": _generate_web_pages(rng),
    }


def _maybe_replace(rng, value, *replacements):
    return rng.choice(replacements) if rng.random() < 0.1 else value


def _shuffle_with_duplicates(rng, rows):
    with_duplicates = rows + rng.sample(rows, len(rows) // 8) + [rng.choice(rows)] * 30
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_title(rng):
    return " ".join(
        rng.choices(
            WORDS,
            k=rng.choice([700, 1100]) if rng.random() < 0.02 else rng.randint(0, 5),
        )
    )


def _generate_text(rng):
    return " ".join(rng.choices(TAGS * 2 + WORDS, k=rng.randint(0, 7)))


def _generate_tweets(rng):
    deliveries = {
        (rng.randint(-5, 300), rng.choice([-3700, -90, 400]) + rng.randint(0, 180))
        for _ in range(500)
    }
    delays = [0, 0, 0, 0.25, 2, 2.000001, 10, 60, 60.000001, -60, -61, 300, 2000]
    rows = [
        (
            i,
            _maybe_replace(rng, at(s - rng.choice(delays)), None),
            at(s),
            _maybe_replace(rng, rng.randint(1, 6), None),
            _maybe_replace(rng, "ko", None),
            _maybe_replace(rng, _generate_text(rng), None),
        )
        for i, s in sorted(deliveries)
    ]
    spam_rows = [
        (1000 + i, at(30), at(30.5), 9, "ko", "#flood " * 300) for i in range(4)
    ]
    gap_rows = [
        (2000 + i, at(s), at(s), 1, "ko", "#gap")
        for i, s in enumerate([700, 760, 820.000001])
    ]
    return (
        rows
        + spam_rows
        + gap_rows
        + [(3000, at(990), at(990), 1, "ko", "no tags at the end")]
    )


def _generate_tweet_lines(rng):
    def generate_line():
        created_at = at(rng.randint(0, 99)).strftime("%Y-%m-%dT%H:%M:%S.250Z")
        record = {
            "id": _maybe_replace(
                rng, rng.randint(250, 350), "7", 1.5, 2**63, None, True
            ),
            "created_at": _maybe_replace(
                rng,
                created_at,
                "2024-02-30T00:00:00.000Z",
                "2024-01-01T00:00:00Z",
                "soon",
                5,
            ),
            "text": _maybe_replace(rng, _generate_text(rng), None, 7, ["x"]),
            "user": _maybe_replace(rng, {"id": 4}, {"id": "4"}, {}, 4, None),
            "lang": _maybe_replace(rng, "ko", 3, None),
        }
        record.pop(_maybe_replace(rng, None, *record), None)
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        notices = '{"delete":{"id":1}}', '{"limit":null}'
        return _maybe_replace(
            rng,
            text,
            None,
            "",
            "[]",
            "null",
            f"[{text}]",
            text[:-3],
            text + "x",
            text + text,
            *notices,
        )

    return [(i, at(-90 + i // 2), generate_line()) for i in range(360)]


def _generate_post_ids(rng, base_id):
    return sorted(
        (base_id + rng.randint(-4, 4) for _ in range(rng.randint(1, 6))),
        reverse=rng.random() < 0.7,
    )


def _generate_listings(rng):
    rows = [(-900, "nothing", at(0), 0, None, "no id")]
    for cycle in range(40):
        for site_index, site in enumerate(["l1", "l2", "l3"]):
            offset_seconds = -3000 + 90 * cycle - _maybe_replace(rng, 0, 600)
            for line_no, post_id in enumerate(_generate_post_ids(rng, cycle)):
                post_id = (
                    2**40
                    if (site, cycle, line_no) == ("l3", 30, 0)
                    else _maybe_replace(rng, post_id, None, 0)
                )
                fetched_at = at(offset_seconds - _maybe_replace(rng, 0, 60))
                title = _maybe_replace(rng, _generate_title(rng), None, "same")
                rows.append(
                    (
                        3 * cycle + site_index - 20,
                        site,
                        fetched_at,
                        line_no,
                        post_id,
                        title,
                    )
                )
    return rows


def _generate_post_markup(rng, site, post_id):
    post_id = _maybe_replace(rng, post_id, *BAD_IDS)
    if site.startswith("s"):
        line = subject_line(
            post_id, _maybe_replace(rng, "", "[공지] ") + _generate_title(rng)
        )
        return [
            _maybe_replace(rng, line, "  " + line, line[:30], line[:52]),
            '<td class="name">writer</td>',
        ]
    title = _maybe_replace(rng, "", "\t") + f"<strong>{_generate_title(rng)}</strong>"
    author_line = '<a href="/u"><strong>writer</strong></a>'
    return [
        marker_line(post_id),
        author_line,
        *_maybe_replace(rng, [title], [], [title, "<strong>[3]</strong>"]),
    ]


def _generate_board_pages(rng):
    rows = []
    for cycle in range(30):
        for site_index, site in enumerate(["s1", "s2", "m1", "m2", "stranger", "l1"]):
            lines = [
                line
                for post_id in _generate_post_ids(rng, cycle)
                for line in _generate_post_markup(rng, site, post_id)
            ]
            html = rng.choice(["\n", "\r\n"]).join(["<strong>board</strong>", *lines])
            status = rng.choice([200] * 6 + [None, 0, 102, 304, 500])
            fetched_at = at(21 * (cycle - 15 - _maybe_replace(rng, 0, 1, 5)))
            rows.append(
                (
                    6 * cycle + site_index,
                    site,
                    fetched_at,
                    status,
                    _maybe_replace(rng, html, None, "", html[:99]),
                )
            )
    return rows


def _encode_page(rng, page):
    charset = rng.choice(["UTF-8", "utf-8", "EUC-KR", "euc-kr"] * 3 + [None, "klingon"])
    if page[-1] is None:
        return (*page[:-1], charset, None)
    body = page[-1].encode(
        "euc_kr" if (charset or "").upper() == "EUC-KR" else "utf-8",
        "xmlcharrefreplace",
    )
    offset = rng.randint(0, len(body))
    return (
        *page[:-1],
        charset,
        _maybe_replace(
            rng,
            body,
            body[:offset] + b"\xff" + body[offset:],
            body[:offset] + body[offset + 1 :],
        ),
    )


def _generate_feed_lines(rng):
    rows = []
    for cycle in range(60):
        site = rng.choice(["s1", "s2", "m1", "m2", "stranger", "l1"])
        for post_id in _generate_post_ids(rng, cycle // 2):
            post_id = _maybe_replace(rng, post_id, *BAD_IDS)
            title = _generate_title(rng)
            payload = (
                subject_line(post_id, title)
                if site[0] == "s"
                else f"{post_id}::: <strong>{title}</strong>"
            )
            line = f"{site}:::{payload}"
            raw_line = _maybe_replace(
                rng,
                line,
                None,
                "",
                site,
                " " + line,
                line.upper(),
                line[:7],
                line + line,
            )
            rows.append((len(rows), at(len(rows) * 0.5 - 30), raw_line))
    return rows


def _generate_index_docs(rng):
    def generate_document(doc_id):
        index = _maybe_replace(rng, rng.choice(["keywords", "hashtags"]), "other")
        offset_hours = rng.choice([0, 9])
        pattern = "%Y-%m-%dT%H:%M:%S" if index == "keywords" else "%Y%m%dT%H%M%S"
        timestamp = at(3600 * offset_hours + 100 * rng.randint(-36, -24)).strftime(
            f"{pattern}.000+0{offset_hours}00"
        )
        timestamp = _maybe_replace(
            rng,
            timestamp,
            timestamp.replace("T", "T9"),
            timestamp.replace("31", "32"),
            timestamp[:-5],
        )
        number_field = (
            f',"number":"{_maybe_replace(rng, rng.randint(1, 6), *BAD_IDS)}"'
            if index == "keywords"
            else ""
        )
        word = _maybe_replace(rng, rng.choice(WORDS), "line\nbreak", 'x","number":"5')
        body = f'{{"@timestamp":"{timestamp}","word":"{word}"{number_field}}}'
        site = rng.choice(["l1", "l2", None])
        return (
            doc_id,
            index,
            site,
            _maybe_replace(rng, body, None, body[:-1], body + "\n", body + "}"),
        )

    return [generate_document(doc_id) for doc_id in range(600)]


def _generate_web_pages(rng):
    templates = [
        "<title>{}</title>",
        "</title><title>{}\nmore</title><title>2</title>",
        "<title>{}",
        "<TITLE>{}</TITLE>",
    ]
    pages = [
        _maybe_replace(rng, rng.choice(templates).format(_generate_title(rng)), None)
        for _ in range(40)
    ]
    return [
        (i, _maybe_replace(rng, "https://example.com/", None), html)
        for i, html in enumerate(pages)
    ]
