"""Schemas of the input tables."""

SCHEMAS = {
    # One row per tweet delivery; ts is the tweet's creation time.
    "tweets": "tweet_id long, ts timestamp, received_at timestamp, user_id long, lang string, text string",
    # Raw JSON lines of the message stream.
    "tweet_lines": "line_id long, received_at timestamp, line string",
    # Board lookup table.
    "boards": "site string, layout string, topic string",
    # One row per stored poll of a board's index page, as decoded HTML or raw bytes.
    "board_pages": "poll_id long, site string, fetched_at timestamp, status int, html string",
    "raw_pages": "poll_id long, site string, fetched_at timestamp, status int, charset string, body binary",
    # Post lines tagged with their board.
    "feed_lines": "line_id long, received_at timestamp, line string",
    # One row per post listed in a poll.
    "listings": "poll_id long, site string, fetched_at timestamp, line_no int, post_id long, title string",
    # High-water marks and search documents saved by a previous run.
    "saved_marks": "site string, mark long, saved_at timestamp",
    "index_docs": "doc_id long, index_name string, site string, body string",
    # Manually maintained word lists.
    "stop_words": "word string",
    "track_terms": "list_name string, term string",
    # Crawled web pages.
    "pages": "page_id long, url string, html string",
}
