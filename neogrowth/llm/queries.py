"""Each corpus operator applied to a whole table: functions of (spark, tables folder) that return a DataFrame."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neogrowth.llm import (
    chat,
    decontaminate,
    exact_dedup,
    filter_audit,
    html_text,
    infill,
    licenses,
    packing,
    pseudonyms,
    quality,
    repeats,
    sharding,
    simhash,
)
from neogrowth.llm.tables import read_table

SEQUENCE_TOKENS = 2048
SHARDS = 40
PSEUDONYM_KEY = "spark.neogrowth.pseudonym.key"


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all documents lies in sequences of 2048 tokens, with a checksum of its tokens."""
    packed = packed_pieces(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` with their tokens, a checksum of these, and their places in sequences of 2048 tokens."""
    packed = packing.pack_sequences(packing.tokenise(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)
    return packed.withColumn("ids_crc32", F.crc32("tokens"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, max_bits=3)
    print_hex = F.lpad(F.lower(F.hex("print")), 16, "0")
    return groups.select("doc_id", print_hex.alias("fingerprint"), "component_id", "kept")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size, text checksum and place of every document after a uniform shuffle into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return sharded_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(docs: DataFrame) -> DataFrame:
    """The texts of ``docs``, shuffled into 40 shards whose row counts differ by one at most."""
    return sharding.shuffle_into_shards(docs.select("doc_id", "text"), SHARDS)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays among equal texts (A-Z and a-z are the same)."""
    return exact_dedup.mark_duplicates(read_table(spark, folder, "documents"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is not the beginning of a longer one, as one training text."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms of the same format.

    The key comes from the session's setting ``spark.neogrowth.pseudonym.key``.  Without it, each call draws a key of
    its own: nobody can undo the pseudonyms, but they link no documents of different runs.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or token_hex(16)
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), key)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is fit for training, and whether the filter keeps it."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", "score", (F.col("score") >= quality.KEEP_FROM).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 10-word windows of benchmark items, and which items those are."""
    found = decontaminate.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without the 100-byte strings that start earlier in the corpus."""
    cut = repeats.cut_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes by source, at every place in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document is cut for fill-in-the-middle training, with checksums of the training text and of the text rebuilt from it."""
    made = infill.fill_in_middle(read_table(spark, folder, "documents"))
    again = infill.restored(F.col("output"), F.col("form"))
    sums = F.sha2("output", 256).alias("output_sha256"), F.sha2(again, 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *sums)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    base, own = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.at").alias("first_word"),
        F.array_max("phrases.at").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )
