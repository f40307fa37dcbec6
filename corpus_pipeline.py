"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

``run(spark, folder)`` reads the tables ``documents``, ``labels`` and ``benchmark`` of ``folder``.  Each stage
works on what the one before has kept.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from neogrowth.llm.decontaminate import drop_contaminated
from neogrowth.llm.exact_dedup import drop_duplicates
from neogrowth.llm.quality import drop_poor_documents
from neogrowth.llm.queries import packed_pieces
from neogrowth.llm.simhash import drop_near_duplicates
from neogrowth.llm.tables import read_table
from neogrowth.session import shared_folder


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the table ``labels``, finds fit for training."""
    return drop_poor_documents(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: 3-word shingles, 3 differing bits at most."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their tokens, packed into sequences of 2048 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("quality", drop_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages; each one's output is written to the cluster's shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    work = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
