"""String trimming, tokenization and numeric parsing.

The ``*_sql`` functions return SQL strings for ``selectExpr``: they are applied to every column of dozens of
tables in each micro-batch, where building ``Column`` objects one call at a time would take seconds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, btrim, lit, split, substring_index, when

# Characters trimmed from both ends of a string: the space and all control characters below it.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

INTEGER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def as_column(col: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def trim_blanks(text: Column | str) -> Column:
    """Trim characters up to U+0020 from both ends. Other Unicode whitespace is preserved."""
    return btrim(text, lit(TRIM_CHARS))


def words(text: Column | str) -> Column:
    """Trim the string and split it on ASCII whitespace. A blank string yields an empty array."""
    return array_remove(split(trim_blanks(text), r"\s+"), "")


def whole_part(text: Column | str) -> Column:
    """Truncate a plain decimal string to a 32-bit integer; return null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(PLAIN_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def name_sql(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def list_sql(values: Iterable[str]) -> str:
    """Format strings as a parenthesized list of SQL literals."""
    return f"({', '.join(map(text_sql, values))})"


def trim_blanks_sql(text: str) -> str:
    """Build the SQL equivalent of ``trim_blanks``."""
    escaped = "".join(f"\\u{ord(char):04x}" for char in TRIM_CHARS)
    return f"btrim({text}, '{escaped}')"


def is_blank_sql(text: str) -> str:
    """Build a SQL predicate for strings that are null, empty or contain only characters up to U+0020."""
    return rf"({text} RLIKE r'[^\x00-\x20]') IS NOT TRUE"


def safe_cast_sql(text: str, data_type: str, decimal_pattern: str = DECIMAL) -> str:
    """Build SQL that casts the string expression ``text`` to ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return text
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type in ("int", "bigint"):
        return f"CASE WHEN {text} RLIKE r'{INTEGER}' THEN {cast_expr} END"
    if data_type == "double":
        return f"CASE WHEN {text} RLIKE r'{decimal_pattern}' AND abs({cast_expr}) < double('inf') THEN {cast_expr} END"
    return cast_expr
