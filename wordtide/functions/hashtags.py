"""Extraction and normalization of hashtags and track terms in message text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTERS = r"\p{L}\p{Nd}_"


def is_tag(piece: Column) -> Column:
    return piece.startswith("#")


def tags_of(text: Column | str) -> Column:
    """Extract the space-separated tokens that start with ``#``, verbatim and including duplicates."""
    return F.regexp_extract_all(text, F.lit("#(?<![^ ]#)[^ ]*"), 0)


def tag_word(tag: Column | str) -> Column:
    """Remove every ``#`` from a hashtag to get its indexed form."""
    return F.replace(tag, F.lit("#"))


def extract_search_tokens(text: Column | str) -> Column:
    """Extract lowercased runs of letters, digits and underscores to match against track terms."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_WORD_CHARACTERS}]+"), 0)


def normalize_search_term(term: Column | str) -> Column:
    """Normalize a track term for matching by lowercasing it and removing one leading ``#``."""
    return F.regexp_replace(F.lower(term), r"\A#", "")


def normalize_word(text: Column | str) -> Column:
    """Lowercase text and keep only letters, digits and underscores."""
    return F.regexp_replace(F.lower(text), f"[^{_WORD_CHARACTERS}]+", "")


def fold_tag(tag: Column | str) -> Column:
    """Return a hashtag's canonical form: NFC-normalized, lowercased and without punctuation."""

    @F.pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return normalize_word(normalize_nfc(tag))
