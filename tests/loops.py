"""Pure-Python reference implementation of the forum job, for results that cannot be expressed in SQL."""

import json
import re
from collections import defaultdict


def decode(charset, body):
    """Decode a page body and return ``(outcome, html)``."""
    codec = {"utf-8": "utf-8", "euc-kr": "euc_kr"}.get(
        "utf-8" if charset is None else charset.lower()
    )
    if body is None or codec is None:
        return "no_body" if body is None else "unknown_charset", None
    html = body.decode(codec, "replace")
    return "damaged" if "�" in html else "clean", html


def clean(token):
    for noise in ["ㄷ", "有", "無", "ㅠ", "jpg", "?", "ㅋ", "."]:
        token = token.replace(noise, "")
    return token


def extract_post_lines(html, layout):
    """Yield ``(line_no, line, post_id, title)`` for each post line. Malformed subject lines have a null ID."""
    pending_id = None
    for line_no, line in enumerate(re.split(r"\r?\n", html)):
        if layout == "subject" and 'td class="sbj"' in line and "[공지]" not in line:
            match = re.match(
                r"[^>]*>[^>;]*;[^>;]{3}([+-]?[0-9]{1,18})[^>;](?:;[^>]*)?>([^>]*)", line
            )
            yield line_no, line, match and int(match[1]), match and match[2][:-3]
        elif layout == "marker" and "bullpen2&mbsIdx" in line:
            match = re.match(r"[^&]*&mbsIdx=([+-]?[0-9]{1,18})(?:&|\Z)", line)
            pending_id = match and int(match[1])
        elif pending_id and "<strong>" in line and "a href" not in line:
            yield line_no, line, pending_id, re.sub("</?strong>", "", line)
            pending_id = None


def parse_feed_line(line, layout):
    """Parse a routed feed line into ``(post_id, title, reason)``."""
    try:
        if layout == "subject":
            parts = line.partition(":::")[2].split(">")
            raw_id, title = parts[1].split(";")[1][3:-1], parts[2][:-3]
        else:
            parts = line.split(":::")
            raw_id, title = parts[1], parts[2].replace("<strong>", "").replace(
                "</strong>", ""
            )
    except IndexError:
        return None, None, "missing_piece"
    return (
        (int(raw_id), title, None)
        if re.fullmatch("[+-]?[0-9]{1,18}", raw_id)
        else (None, None, "bad_id")
    )


def parse_raw_page_lines(raw_pages, boards):
    """Decode raw pages and yield ``(poll_id, site, fetched_at, line_no, line, post_id, title)`` per post line."""
    layouts = {site: layout for site, layout, _ in boards}
    for poll_id, site, fetched_at, status, charset, body in set(raw_pages):
        html = decode(charset, body)[1]
        if (status or 0) >= 200 and html:
            yield from (
                (poll_id, site, fetched_at, *line)
                for line in extract_post_lines(html, layouts.get(site))
            )


def extract_new_keywords(listings, stop_words, limit=None):
    """Return ``(site, post_id, word, poll_id, fetched_at)`` for keywords in new posts.

    If ``limit`` is set, only that many tokens are processed per poll.
    """
    polls, high_water_marks, keywords = defaultdict(list), defaultdict(int), set()
    for poll_id, site, fetched_at, line_no, post_id, title in set(listings):
        polls[poll_id, site].append(
            (line_no, post_id or 0, (title or "").rstrip(" "), fetched_at)
        )
    for (poll_id, site), rows in sorted(polls.items()):
        new_posts = [row for row in sorted(rows) if row[1] > high_water_marks[site]]
        tokens = [
            (post_id, token, ts)
            for _, post_id, title, ts in new_posts
            if title
            for token in title.split(" ")
        ]
        tokens = tokens[:limit]
        post_ids = (
            [row[1] for row in new_posts]
            if limit is None
            else [token[0] for token in tokens]
        )
        high_water_marks[site] = max([high_water_marks[site], *post_ids])
        keywords |= {
            (site, post_id, clean(token), poll_id, ts) for post_id, token, ts in tokens
        }
    return {row for row in keywords if row[2] not in {"", ",", *stop_words}}


def build_keyword_documents(listings, stop_words, limit=None):
    for site, post_id, word, poll_id, ts in extract_new_keywords(
        listings, stop_words, limit
    ):
        formatted_ts = f"{ts:%Y-%m-%dT%H:%M:%S}.{ts.microsecond // 1000:03d}+0000"
        document = {"@timestamp": formatted_ts, "word": word, "number": str(post_id)}
        yield site, post_id, word, poll_id, formatted_ts, json.dumps(document)
