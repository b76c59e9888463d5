"""Readers for the corpus jobs' input tables. Each table is projected and cast to its declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.batches import configure_arrow_batch_size
from wordtide.settings import get_table_location

DOCUMENTS_SCHEMA = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
LABELS_SCHEMA = {"doc_id": "long", "quality": "int", "toxic": "int"}
EMBEDDINGS_SCHEMA = {"vec_id": "long", "embedding": "array<double>"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "labels", LABELS_SCHEMA)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "embeddings", EMBEDDINGS_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: dict[str, str]
) -> DataFrame:
    configure_arrow_batch_size(spark)
    file_format, path = get_table_location(spark, data_dir, table_name, "parquet")
    df = spark.read.format(file_format).load(path)
    return df.select(
        *(F.col(column).cast(data_type) for column, data_type in schema.items())
    )
