"""Readers for input tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.files import Folder
from roadpulse.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure(spark)
        .read.schema(schemas.TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream whose first micro-batch contains all existing data."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    # The file stream source accepts a single file only if its path is a glob pattern.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    return (
        configure(spark)
        .readStream.schema(schemas.TABLE_SCHEMAS[name])
        .parquet(f"{escaped_dir}/{{{name}}}.parquet")
    )
