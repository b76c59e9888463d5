"""JSON document formats for the keyword and hashtag search indexes."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SearchIndex:
    """A search index and its document format."""

    name: str
    time_pattern: str
    time_shape: str
    numbered: bool

    @property
    def body_shape(self) -> str:
        """Regex for a document body with an unescaped word. Captures the timestamp, word and number."""
        number_regex = r',"number":"([0-9]{1,18})"' if self.numbered else "()"
        return rf'(?s)\A\{{"@timestamp":"({self.time_shape})","word":"(.*)"{number_regex}\}}\z'


KEYWORDS_INDEX = SearchIndex(
    "keywords",
    "yyyy-MM-dd'T'HH:mm:ss.SSSZ",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}",
    True,
)
HASHTAGS_INDEX = SearchIndex(
    "hashtags", "yyyyMMdd'T'HHmmss.SSSZ", r"\d{8}T\d{6}\.\d{3}[+-]\d{4}", False
)
INDEXES = (KEYWORDS_INDEX, HASHTAGS_INDEX)


def to_document(
    timestamp: Column, word: Column, number: Column | None = None
) -> Column:
    """Serialize a document as escaped JSON. Every field is a string, and a null number is omitted."""
    fields = [timestamp.alias("@timestamp"), word.alias("word")]
    if number is not None:
        fields.append(number.cast("string").alias("number"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def document_id(*keys: str) -> Column:
    """Hash the key columns into a deterministic id, so that resending a document overwrites it."""
    return F.sha2(F.to_json(F.struct(*keys)), 256)


def format_template(template: str, *values: Column | str) -> Column:
    """Substitute a value for each ``%s``. Unlike ``format_string``, this parses the template only once."""
    prefix, *literals = template.split("%s")
    parts = (
        part
        for value, literal in zip(values, literals, strict=True)
        for part in (value, F.lit(literal))
    )
    return F.concat(F.lit(prefix), *parts)
