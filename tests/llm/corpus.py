"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_folder

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row key block bucket group offset total slice draw digest size start length found ids at a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  two  blanks,and.stops . ,\n\n\nend \n",
    "it's they'll 'tis 12.5% a b 　c  d\x85 e\x1c f",
    "中文 没有 空格。emoji 🙂🙂 é é ß İ \x00 nul",
    "before <|endoftext|> after<|endoftext|>  <|endoftext|>",
    "x" * 3000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random words interleaved with stop words, so that different seeds share no long passage."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if i % 4 == 3 else word
        for i, word in enumerate(random_words)
    )


def frame(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding columns that collide with operators' internal names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    documents_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return documents_df.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    ).repartition(num_partitions)


def assert_extra_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def sample_rows(scale: str = "sf0.001") -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_folder(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
