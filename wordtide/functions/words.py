"""Title tokenization and cleaning. The only delimiter is U+0020, and case is preserved."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean emoticons (shivering, crying, laughing), attachment labels and punctuation, in removal order.
NOISE_SUBSTRINGS = ("ㄷ", "有", "無", "ㅠ", "jpg", "?", "ㅋ", ".")

# Tokens that count as blank after cleaning.
BLANK_TOKENS = ("", ",", ".")


def tokens(title: Column | str) -> Column:
    """Split a title into tokens, dropping only trailing empty ones. Return null if there are no tokens."""
    return F.split(F.nullif(F.rtrim(title), F.lit("")), " ")


def strip_noise(text: Column, noise: Sequence[str] = NOISE_SUBSTRINGS) -> Column:
    """Remove each noise substring in one pass, in order: ``jㄷpg`` becomes empty, ``j.pg`` becomes ``jpg``.

    Substrings that contain a space cannot occur within a token and are skipped. Cleaning a whole title is
    therefore equivalent to cleaning each token, and much cheaper.
    """
    for substring in noise:
        if " " not in substring:
            text = F.replace(text, F.lit(substring))
    return text


def tokenize_and_clean(
    title: Column, noise: Sequence[str] = NOISE_SUBSTRINGS
) -> Column:
    """Split a title into tokens with noise removed, preserving token positions."""
    return F.split(strip_noise(title, noise), " ")


def is_blank(word: Column) -> Column:
    return word.isin(*BLANK_TOKENS)
