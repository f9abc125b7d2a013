"""Search operators: query by example, top terms and full-text search."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from numbers import Number
from operator import add, and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    asc,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    row_number,
    when,
)

from parcelhouse.operators.ordered import with_global_row_number
from parcelhouse.sizing import ensure_parallelism
from parcelhouse.workspace import materialize

# A search term is one Chinese character, or a run of other letters and digits.
_WORD_CHARACTER = r"[\p{L}\p{N}&&[^\p{IsHan}]]"
_TERM_PATTERN = rf"\p{{IsHan}}|{_WORD_CHARACTER}+"

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

# Size limits for a highlight fragment. Further matches start a new fragment.
_HITS_PER_FRAGMENT = 4
_FRAGMENT_CONTEXT = 20


def _is_set(value: Any) -> bool:
    if isinstance(value, Number) and not isinstance(value, bool):
        return value > 0
    return value not in (None, "")


def matches_example(example: Mapping[str, Any]) -> Column:
    """Build an equality predicate from ``example``, ignoring nulls, empty strings and non-positive numbers."""
    return reduce(
        and_,
        [col(name) == value for name, value in example.items() if _is_set(value)],
        lit(True),
    )


def find_by_example(
    df: DataFrame, example: Mapping[str, Any], limit: int | None = None
) -> DataFrame:
    """Return the rows that match an example, optionally capped at ``limit`` arbitrary rows."""
    matched_df = df.where(matches_example(example))
    return matched_df if limit is None else matched_df.limit(limit)


def find_by_examples(df: DataFrame, examples: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Return one row per match of each example, with its 1-based ``example_no``, in a single scan."""
    conditions = [matches_example(example) for example in examples]
    example_numbers = array_compact(
        array(*[when(condition, i) for i, condition in enumerate(conditions, 1)])
    )
    return df.where(reduce(or_, conditions)).select(
        explode(example_numbers).alias("example_no"), "*"
    )


def top_terms(df: DataFrame, fields: Sequence[str], size: int = 10) -> DataFrame:
    """Return the ``size`` most frequent non-null values per text field, with exact counts and the total row count.

    Spark applies the rank limit in each task before the shuffle, so no task sorts all the values of a field.
    """
    field_map = create_map(
        *[part for field in fields for part in (lit(field), col(field))]
    )
    rank = row_number().over(
        Window.partitionBy("field_name").orderBy(desc("doc_count"), "term")
    )
    return (
        df.select(explode(field_map).alias("field_name", "term"))
        .where("term IS NOT NULL")
        .groupBy("field_name", "term")
        .agg(count("*").alias("doc_count"))
        .withColumn("term_rank", rank)
        .where(col("term_rank") <= size)
        .withColumn("total_hits", df.agg(count("*")).scalar())
    )


def tokenize_text(text: Column) -> Column:
    """Split text into lowercase terms, preserving their order."""
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _highlight_fragments(
    field: str, terms: Sequence[str], max_fragments: int | None
) -> Column:
    """Extract fragments of a field with matches wrapped in ``<em>``, keeping the first ``max_fragments`` if set."""
    boundary = f"(?:(?<!{_WORD_CHARACTER})|(?!{_WORD_CHARACTER}))"
    match_pattern = f"(?iu)(?:{boundary}(?:{'|'.join(terms)}){boundary})++"
    context = f"(?:(?!</?em>).){{0,{_FRAGMENT_CONTEXT}}}+"
    fragment_pattern = (
        f"(?s){context}(?:<em>.*?</em>{context}){{1,{_HITS_PER_FRAGMENT}}}+"
    )
    fragments = regexp_extract_all(
        regexp_replace(field, match_pattern, "<em>$0</em>"), lit(fragment_pattern), 0
    )
    return fragments if max_fragments is None else F.slice(fragments, 1, max_fragments)


@dataclass(frozen=True)
class SearchHits:
    """Search results: the ``id`` and ``score`` of rows matching any of the ``terms``, and their ``total`` count."""

    scored: DataFrame
    total: int
    terms: list[str]


def find_hits(df: DataFrame, fields: Sequence[str], query: str) -> SearchHits:
    """Find the rows whose ``fields`` contain a ``query`` term, scored by BM25 (Robertson and Zaragoza, 2009).

    Each row is tokenized once, keeping only its document length and the frequencies of the query terms.
    """
    terms = (
        df.sparkSession.range(1)
        .select(array_distinct(tokenize_text(lit(query))))
        .first()[0]
    )
    if not terms:
        raise ValueError(f"there is nothing to search for in {query!r}")
    tf_cols = [f"count_{i}" for i in range(len(terms))]
    tokens = explode(array(tokenize_text(concat_ws(" ", *fields))))
    tokenized_df = ensure_parallelism(df, "id").select("id", tokens.alias("terms"))
    tf_exprs = [
        (F.size("terms") - F.size(array_remove("terms", term))).alias(name)
        for term, name in zip(terms, tf_cols)
    ]
    term_counts_df = materialize(
        tokenized_df.select("id", F.size("terms").alias("length"), *tf_exprs),
        "term-counts",
    )

    is_hit = reduce(add, map(col, tf_cols)) > 0
    doc_count, avg_doc_length, total_hits, *doc_freqs = term_counts_df.agg(
        count("*"),
        avg("length"),
        count_if(is_hit),
        *[count_if(col(name) > 0) for name in tf_cols],
    ).first()
    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * col("length") / (avg_doc_length or 1.0)
    )
    idfs = [
        math.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        for doc_freq in doc_freqs
    ]
    score = sum(
        idf * (_BM25_K1 + 1) * col(name) / (col(name) + length_norm)
        for idf, name in zip(idfs, tf_cols)
    )
    return SearchHits(
        term_counts_df.where(is_hit).select("id", score.alias("score")),
        total_hits,
        terms,
    )


def ranked_search(
    df: DataFrame,
    fields: Sequence[str],
    query: str,
    size: int = 10,
    fragments: int | None = None,
) -> DataFrame:
    """Return the top ``size`` hits with ``hit_rank``, ``id``, ``score``, ``highlight`` and ``total_hits``.

    A highlight shows every match, unless ``fragments`` limits the number of fragments per field.
    """
    hits = find_hits(df, fields, query)
    sort_order = [desc("score"), asc("id")]
    top_hits_df = hits.scored.orderBy(*sort_order).limit(size)
    top_hits_df = top_hits_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("hit_rank"), "*"
    )
    highlight = concat_ws(
        " … ", *[_highlight_fragments(field, hits.terms, fragments) for field in fields]
    )
    return (
        df.select("id", *fields)
        .join(top_hits_df, "id")
        .select(
            "hit_rank",
            "id",
            "score",
            highlight.alias("highlight"),
            lit(hits.total).cast("bigint").alias("total_hits"),
        )
    )


def faceted_search(
    df: DataFrame,
    fields: Sequence[str],
    query: str,
    facet_fields: Sequence[str],
    size: int = 10,
) -> DataFrame:
    """Return hits, their total and facets in one DataFrame, labelled by ``section`` with a 1-based ``place``.

    ``total`` has the hit count as ``doc_count``, and ``hits`` has every ``id`` and ``score``, best first. Each of
    the ``facet_fields`` has a section with its ``size`` most frequent values among the hits, as ``term``.
    """
    hits = find_hits(df, fields, query)
    ranked_df = with_global_row_number(
        hits.scored.withColumn("worse", -col("score")), ["worse", "id"], "place"
    )
    total_sql = f"SELECT 'total' AS section, 1L AS place, string(NULL) AS term, {hits.total}L AS doc_count"
    sections = [
        ranked_df.selectExpr("'hits' AS section", "place", "id", "score"),
        df.sparkSession.sql(total_sql),
    ]
    if facet_fields:
        values_df = df.select(
            "id",
            *[col(field).cast("string") for field in facet_fields if field != "id"],
        )
        facets_df = top_terms(
            values_df.join(hits.scored, "id", "left_semi"), facet_fields, size
        )
        sections.append(
            facets_df.selectExpr(
                "field_name AS section",
                "bigint(term_rank) AS place",
                "term",
                "doc_count",
            )
        )
    return reduce(
        lambda acc, section_df: acc.unionByName(section_df, allowMissingColumns=True),
        sections,
    )
