"""Strict parsing of JSON objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    lit,
    regexp_replace,
    when,
)

from parcelhouse.functions.text import as_column

TEXT_FIELDS = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Skips strings, punctuation and integers to match the next number with a fraction or an exponent.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)
_HAS_DECIMAL_PATTERN = r'"\s*:\s*-?[0-9]+[.eE]'


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so Catalyst does not re-evaluate it in every filter."""
    return explode(array(expr))


def with_json_object(
    df: DataFrame, output_col: str, json_col: Column | str, fields_ddl: str
) -> DataFrame:
    """Add struct ``output_col`` with schema ``fields_ddl``; null unless ``json_col`` is one complete JSON object.

    ``from_json`` ignores trailing content, so the input is wrapped in an array and followed by a sentinel element
    that the parser must reach. It also tolerates parse errors, which is acceptable for type mismatches but not for
    malformed JSON, so corrupt records are parsed again without field types to validate their syntax.
    """
    wrapped = concat(lit('{"pair":['), as_column(json_col), lit(',{"_is_end":true}]}'))

    def parse_as(element_type: str) -> Column:
        return from_json(
            wrapped, f"pair array<{element_type}>, fault string", _STRICT_JSON_OPTIONS
        )

    is_complete = F.expr(
        f"size({output_col}.pair) = 2 AND get({output_col}.pair, 1)._is_end"
    )
    is_well_formed = (
        F.expr(f"{output_col}.fault IS NULL") | parse_as("string")["fault"].isNull()
    )
    df = df.withColumn(
        output_col, evaluate_once(parse_as(f"struct<{fields_ddl}, _is_end boolean>"))
    )
    return df.withColumn(
        output_col,
        evaluate_once(
            when(is_complete & is_well_formed, F.expr(f"{output_col}.pair[0]"))
        ),
    )


def quote_decimals(json_col: Column | str) -> Column:
    """Quote decimal numbers to preserve their formatting, so ``12.50`` is not read as ``12.5``."""
    json_col = as_column(json_col)
    return when(
        json_col.rlike(_HAS_DECIMAL_PATTERN),
        regexp_replace(json_col, _NEXT_DECIMAL_PATTERN, '$1"$2"'),
    ).otherwise(json_col)
