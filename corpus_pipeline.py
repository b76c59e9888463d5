"""From raw documents to token ids: drop what is toxic or duplicated, redact, rebalance and encode.

Each stage reads the output of the previous one and materializes its result as Parquet in the shared directory,
so that losing an executor never triggers recomputation of an earlier stage.

Run it as ``spark-submit corpus_pipeline.py --input FOLDER --output FOLDER``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.mixing import resample
from wordtide.llm.near_duplicates import drop_near_duplicates
from wordtide.llm.pii import redact, train_span_model
from wordtide.llm.queries import (
    DOMAIN_WEIGHTS,
    build_domain_classifier,
    round_trip,
    build_toxicity_model,
)
from wordtide.llm.tables import DOCUMENTS_SCHEMA, read_documents, read_labels
from wordtide.llm.toxicity import drop_toxic
from wordtide.scratch import materialize
from wordtide.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept. Without labels, nothing is dropped."""
    return drop_toxic(
        docs, build_toxicity_model(docs, read_labels(spark, sf_dir))
    ).select(*DOCUMENTS_SCHEMA)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping one row with the smallest id per cluster.

    Documents with no words or a null id are not clustered and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS_SCHEMA))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. Null texts are left unchanged."""
    redacted_df = redact(docs.select(*DOCUMENTS_SCHEMA), train_span_model(docs))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each domain reaches its target token share, preserving the expected token count.

    Upsampled copies keep their id. Null and empty texts are sampled like any other. If no document is labelled, each
    is kept exactly once.
    """
    docs = docs.select(*DOCUMENTS_SCHEMA)
    return resample(
        docs, build_domain_classifier(docs, read_labels(spark, sf_dir)), DOMAIN_WEIGHTS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with SHA-256 digests of the ids and the decoded text. A null text has no ids."""
    return round_trip(docs).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_domains),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Columns outside its schema are dropped.

    An empty table produces an empty result at every stage.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the folder with documents and labels",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder to write Parquet to",
    )
    args = parser.parse_args(argv)
    run(build_session("wordtide corpus pipeline"), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
