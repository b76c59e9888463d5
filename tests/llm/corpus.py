"""Synthetic corpora and pure-Python reference implementations of logic shared by several operators."""

import random
import re
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.support import create_arrow_table, create_df, append_input_file

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ich ung keit ä ü ber ge zu ach tz".split(),
    "fr": "eau ou é è ai oi ment que eux le ç ier".split(),
}
COMMON_WORDS = {
    "en": ["the", "a", "of", "is"],
    "de": ["der", "die", "und"],
    "fr": ["le", "la", "de", "et"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "12345 !!!",
    "\x00 é\U0001f600 한글 İ x",
    "x" * 30_000,
]


def generate_text(seed, n_words=80, lang="en"):
    """Generate synthetic text in which about a quarter of the words are stop words."""
    rng = random.Random(seed)
    generate_word = lambda: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
    return " ".join(
        rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.25 else generate_word()
        for _ in range(n_words)
    )


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def numbered(spark, texts):
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark, rows):
    return create_df(spark, "doc_id long, text string", list(rows))


def write_corpus(input_dir, docs=(), labels=()):
    """Write documents, given as ``(doc_id, text, lang)``, and labels to ``input_dir`` and return its path."""
    append_input_file(
        input_dir,
        "documents",
        create_arrow_table(
            DOCUMENTS_SCHEMA,
            [(*doc, "web", doc[1] and len(doc[1]) or 0) for doc in docs],
        ),
    )
    append_input_file(input_dir, "labels", create_arrow_table(LABELS_SCHEMA, labels))
    return str(input_dir)


def run_sql(sql, input_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(input_dir, f"{name}.parquet"))
            ).create_view(name)
        return pa.table(connection.sql(sql))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def tokenize_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def components(sets, threshold_percent):
    """Map each key to the smallest key in its connected component, linking sets that meet the Jaccard threshold."""
    roots = {key: key for key in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        if (
            set_a
            and set_b
            and roots[a] != roots[b]
            and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
        ):
            low, high = sorted([roots[a], roots[b]])
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots
