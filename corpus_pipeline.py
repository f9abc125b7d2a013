"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves the ``documents`` schema. Run as a job with ``spark-submit corpus_pipeline.py SOURCE TARGET``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from parcelhouse.llm.decontamination import decontaminate
from parcelhouse.llm.jaccard import remove_near_duplicates
from parcelhouse.llm.packing import pack_documents
from parcelhouse.llm.quality import apply_rules
from parcelhouse.llm.queries import PACKING_END_ID, SEQUENCE_TOKENS
from parcelhouse.llm.repeats import remove_repeats
from parcelhouse.llm.runtime import store
from parcelhouse.session import build_session
from parcelhouse.sizing import ensure_parallelism
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.storage.files import temporary_steps

# Low enough to detect a duplicated 50-word passage even if its words are short.
MIN_REPEAT_BYTES = 200


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a ``document`` struct, so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def _apply_span_removal(spans_df: DataFrame, text_col: str) -> DataFrame:
    """Replace the text with ``text_col`` where ``spans`` were removed, and drop documents that become blank."""
    document = col("document").withField("text", col(text_col))
    doc_schema = spans_df.schema["document"].dataType
    if "n_chars" in doc_schema.names:
        document = document.withField(
            "n_chars", length(text_col).cast(doc_schema["n_chars"].dataType)
        )
    retained = when(size("spans") == 0, array("document")).when(
        col(text_col).rlike(r"\S"), array(document)
    )
    return spans_df.select(inline(retained))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts fail; rows are not deduplicated."""
    return (
        apply_rules(_nest_documents(ensure_parallelism(docs, "doc_id")))
        .where("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Null and blank texts never match other documents and are kept. Duplicate rows are reduced to one.
    """
    return remove_near_duplicates(docs, width=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all copies of duplicated passages. Null and short texts are kept; long duplicate rows are all dropped."""
    return _apply_span_removal(
        remove_repeats(_nest_documents(docs), MIN_REPEAT_BYTES), "kept_text"
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap ``benchmark`` items. Other documents, including null texts, are unchanged."""
    return _apply_span_removal(
        decontaminate(
            _nest_documents(docs), Snapshot(spark, sf_dir).dataset("benchmark")
        ),
        "clean_text",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, one row per chunk with its ids. Null or empty text yields only the end token."""
    return pack_documents(docs, SEQUENCE_TOKENS, PACKING_END_ID)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Empty input produces empty output.

    Each stage is materialized in the shared work directory; only the final output is retained.
    """
    docs = Snapshot(spark, sf_dir).dataset("documents")
    with temporary_steps(spark):
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            docs = store(
                stage(spark, docs, sf_dir), name, is_result=stage_number == len(STAGES)
            ).rows
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.source).write.parquet(
        arguments.target
    )
