"""Queries that run the corpus operators on a data directory with production settings and report result digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, size

from parcelhouse.llm.chat import ChatTemplate, audit_chats, format_chats
from parcelhouse.llm.decontamination import decontaminate
from parcelhouse.llm.jaccard import near_duplicate_classes
from parcelhouse.llm.packing import pack_documents
from parcelhouse.llm.quality import apply_rules
from parcelhouse.llm.repeats import remove_repeats
from parcelhouse.llm.sharding import assign_shards
from parcelhouse.llm.spans import covered_bytes
from parcelhouse.llm.token_counts import UnigramVocabulary, count_tokens
from parcelhouse.llm.token_shards import write_token_shards
from parcelhouse.llm.tokenizing import tokenizer_file
from parcelhouse.sizing import ensure_parallelism
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.workspace import new_work_folder

SEQUENCE_TOKENS = 1024
PACKING_END_ID = 2
END_OF_TEXT_ID = 50256
SHARDS = 24
_TEXT_BYTES = "bigint(coalesce(octet_length(text), 0))"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        Snapshot(spark, data_dir).dataset("documents").select("doc_id", "text"),
        "doc_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        _load_documents(spark, data_dir), SEQUENCE_TOKENS, PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with loss on assistant content only, and decode the result into digests."""
    template = ChatTemplate(tokenizer_file(), learn_end=False)
    return audit_chats(format_chats(turns, template), template)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using three-word shingles and a Jaccard threshold of 0.9."""
    return near_duplicate_classes(
        Snapshot(spark, data_dir).dataset("documents"), width=3, percent=90
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate substrings of at least 400 bytes, and a digest of the remainder."""
    deduped = remove_repeats(
        Snapshot(spark, data_dir).dataset("documents").select("doc_id", "text"),
        min_bytes=400,
    )
    return deduped.select(
        "doc_id",
        expr(_TEXT_BYTES).alias("n_bytes"),
        covered_bytes(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main statistics and rule results. ``base_failed`` flags short or mostly repeated text."""
    return apply_rules(_load_documents(spark, data_dir)).selectExpr(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams or whole shorter items, and which items match."""
    items = Snapshot(spark, data_dir).dataset("benchmark")
    return decontaminate(
        _load_documents(spark, data_dir), items, min_words=10, min_coverage=1.0
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, balanced by row count and stratified by source."""
    documents = (
        Snapshot(spark, data_dir)
        .dataset("documents")
        .select("doc_id", "source", "text")
    )
    return assign_shards(documents, SHARDS).selectExpr(
        "doc_id",
        f"{_TEXT_BYTES} + 8 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unigram tokens using a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.load(tokenizer_file("piece_bpe_32k.model"))
    token_counts = count_tokens(_load_documents(spark, data_dir), vocabulary)
    return token_counts.selectExpr("doc_id", f"{_TEXT_BYTES} AS n_bytes", "n_tokens")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards, then read them back and return one row per sequence."""
    shards = write_token_shards(
        _load_documents(spark, data_dir),
        new_work_folder(spark, "token-shards"),
        END_OF_TEXT_ID,
    )
    length = shards.sequence_length
    return shards.to_frame(spark).selectExpr(
        "slot",
        "shard",
        "byte_offset",
        "sequence_id",
        f"least({length}, {shards.tokens} - sequence_id * {length}) AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
