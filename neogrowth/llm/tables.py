"""Small helpers shared by the corpus operators: table reading, lineage cuts and column names."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neogrowth.session import shared_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; any file system that Spark knows will do."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, where lost executors cannot take it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder: like ``cut``, but compressed, for larger tables."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def text_key(text: Column) -> Column:
    """A 64-bit hash of a text, which tells rows apart whose ids are equal; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without_listed(docs: DataFrame, listed: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose id and ``text_key`` are in ``listed``; null ids are compared like values."""
    name, key = free_name(docs, "listed_id"), free_name(docs, "listed_key")
    gone = listed.select(F.col(id_col).alias(name), F.col("text_key").alias(key)).distinct()
    same = F.col(id_col).eqNullSafe(F.col(name)) & (text_key(F.col(text_col)) == F.col(key))
    return docs.join(gone, same, "left_anti")
