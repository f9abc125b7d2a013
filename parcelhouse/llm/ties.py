"""Telling apart rows that share a key, so that dealing by hash spreads them and a retry deals them alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, first, lit, sha2, struct, to_json, xxhash64

from parcelhouse.llm.runtime import store, pack_row
from parcelhouse.operators.joins import join_on_keys
from parcelhouse.sizing import get_shuffle_partitions

# By default JSON has times to the millisecond only, which would make different rows look equal.
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def with_tiebreak(rows: DataFrame, key: str) -> DataFrame:
    """Add ``tiebreak``: null where the ``key`` is unique, and else a hash of the row and of which copy of it this is.

    Null is a key like any other. Hashes skip nulls, so hashing a unique key with its tiebreak changes nothing. The
    result depends on the rows alone, not on their order or partitioning. If all keys are unique, only they are read.
    """
    coded = rows.select(pack_row(), xxhash64(key).alias("code"))
    shared = store(
        coded.groupBy("code").count().where("count > 1").select("code"), "shared-keys"
    )
    none = lit(None).cast("long").alias("tiebreak")
    if not shared.count:
        return rows.select("*", none)
    alone, tied = (
        join_on_keys(coded, shared.for_join(), ["code"], how)
        for how in ("left_anti", "left_semi")
    )
    marked = _number_duplicates(tied).select(
        "row.*", xxhash64("content", "copy").alias("tiebreak")
    )
    return alone.select("row.*", none).union(store(marked, "tied-rows").rows)


def with_unique_key(documents: DataFrame) -> DataFrame:
    """Each whole ``row`` with a ``key`` of its ``doc_id`` and ``tiebreak``, which not even a copy of it shares.

    So no join or group by that key can be hot, whatever the ids are.
    """
    told_apart = with_tiebreak(documents.select(pack_row(), "doc_id"), "doc_id")
    return told_apart.select("row", struct("doc_id", "tiebreak").alias("key"))


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Each ``row`` with a digest of its ``content`` and its number ``copy`` among the rows equal to it.

    A window would take all copies to one task. So they are counted where they lie and then made anew: n copies as
    about sqrt(n) runs, which are dealt over the tasks.
    """
    content = sha2(to_json("row", _MICROSECOND_FORMAT_OPTIONS), 256).alias("content")
    counted = rows.groupBy(content).agg(
        first("row").alias("row"), count("*").alias("copies")
    )
    runs = counted.selectExpr(
        "*", "explode(sequence(0, copies - 1, ceil(sqrt(copies)))) AS first"
    )
    dealt = runs.repartition(get_shuffle_partitions(rows), "content", "first")
    last = "least(first + ceil(sqrt(copies)), copies) - 1"
    return dealt.selectExpr(
        "row", "content", f"explode(sequence(first, {last})) AS copy"
    )
