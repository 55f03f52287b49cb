"""Helpers for reading corpus tables and building row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from roadpulse.session import configure

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Cap the Arrow batch size: texts are long, and each task buffers several batches to and from the Python worker.
_ARROW_BATCH_LIMIT_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "16m")

_KEY_BYTES = 16


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_LIMIT_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_LIMIT_CONF)
    return configure(spark)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{table}.parquet")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` with ``new_text``, and recompute ``n_chars`` for rows whose text changed."""
    with_new_text = docs.select(*DOCUMENT_COLUMNS, new_text.alias("new_text"))
    n_chars = when(col("new_text").eqNullSafe(col("text")), col("n_chars")).otherwise(
        length("new_text")
    )
    return with_new_text.withColumns(
        {"n_chars": n_chars, "text": col("new_text")}
    ).drop("new_text")


def row_bytes() -> Column:
    """Return the size of the text plus its key in bytes, so that empty texts also count towards block size."""
    return octet_length(text()).cast("long") + _KEY_BYTES


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(row_bytes())).first()[0] or 0


def row_key(content_hash: Column | None = None) -> Column:
    """Build a non-null ``row_key`` struct that sorts by ``doc_id``, nulls last.

    ``content_hash`` distinguishes rows with the same id, and defaults to a hash of the text.
    """
    content_hash = xxhash64(text()) if content_hash is None else content_hash
    fields = {
        "unnamed": doc_id().isNull(),
        "id": zeroifnull(doc_id()),
        "content": content_hash,
    }
    return struct(*(field.alias(name) for name, field in fields.items())).alias(
        "row_key"
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a row key."""
    return when(~key["unnamed"], key["id"])


def deduplicate_by_row_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per ``row_key``, nested in a ``row`` struct, to avoid join fan-out and column name collisions."""
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        docs.select(key, struct("*").alias("row"))
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy")
    )
