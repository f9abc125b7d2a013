"""Quality rules: a table of thresholds on text statistics, compiled into one projection of built-in functions.

The default rules follow Rae et al., "Scaling language models", 2021, with stop words for four languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from parcelhouse.functions.text import name_sql
from parcelhouse.llm.runtime import let

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"
_WINDOW_WORDS = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as at be by for from have in is it of on or that the this to was with".split(),
    *"auf das dem den der die ein eine für im ist mit nicht sich und von zu".split(),
    *"au ce dans de des du en est et il la le les pas pour que qui sur un une".split(),
    *"al con del el es las los no para por se su una y".split(),
)

# Each ratio with the counts that it divides. A ratio over nothing is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = (
    *"n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
    *"n_stop_words n_lines n_bullet_lines n_ellipsis_lines".split(),
)


@dataclass(frozen=True)
class QualityRule:
    """A text passes if its ``measure``, one of ``COUNTS`` or ``RATIOS``, lies within the limits, both included."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def __post_init__(self):
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"rule {self.name} names the unknown measure {self.measure}"
            )

    def is_broken(self, counts: Column) -> Column:
        if self.measure in RATIOS:
            value = coalesce(
                try_divide(*(counts[name] for name in RATIOS[self.measure])), lit(0.0)
            )
        else:
            value = counts[self.measure]
        return coalesce(
            (value < lit(self.least)) | (value > lit(self.most)), lit(False)
        )


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("too_long", "n_words", most=100_000),
    QualityRule("odd_word_length", "mean_word_length", least=3, most=10),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.02),
    QualityRule("repeated_words", "repeat_word_ratio", most=0.5),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.3),
    QualityRule("mostly_bullets", "bullet_line_ratio", most=0.9),
    QualityRule("many_ellipses", "ellipsis_line_ratio", most=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` of each whole ``text``, the names of its ``failed_rules``, and whether it is ``kept``.

    Words are parted by ASCII white space, and lines by line feeds; only lines with a word count. ``word_chars`` are
    code points, ``n_dup_lines`` equal an earlier line, and ``n_repeat_words`` lie in a run of three words that the
    text has more than once. Stop words count in lower case or with a capital. There is no shuffle and no Python.

    A null text counts like an empty one: all zeros. The work is ``O(n log n)`` in a text's length. Every row is
    judged on its own, so repeated rows get the same verdict. Columns named like the added ones are replaced, all
    others pass untouched, and no rows give no rows.
    """

    def judged(counts: Column) -> Column:
        names = array(
            *[when(rule.is_broken(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        failed = array_compact(names)
        fields = [counts[name].alias(name) for name in COUNTS]
        return struct(
            *fields, failed.alias("failed_rules"), (size(failed) == 0).alias("kept")
        )

    counts = _compute_text_counts(coalesce("text", lit("")), stop_words)
    others = [
        name_sql(name)
        for name in documents.columns
        if name.lower() not in (*COUNTS, "failed_rules", "kept")
    ]
    # Unlike field access, ``inline`` keeps a later filter on the verdict from computing everything a second time.
    return documents.select(*others, inline(transform(array(counts), judged)))


def _compute_text_counts(text: Column, stop_words: Iterable[str]) -> Column:
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOLS)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_lines": size(lines),
            "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(*[counts[name].cast("long").alias(name) for name in COUNTS])

    all_words = regexp_extract_all(text, lit(f"[^{_WHITESPACE}]+"), 0)
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
    )
    return let(
        all_words, lambda words: let(all_lines, lambda lines: counted(words, lines))
    )


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 1).isin(*"-*•‣◦")


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        rtrim(line, lit(" \t\r")),
        lambda bare: bare.endswith("...") | bare.endswith("…"),
    )


def _filter_duplicate_values(values: Column, key) -> Column:
    """The values that, once sorted, stand next to one with the same ``key``."""

    def has_twin(ordered: Column, value: Column, place: Column) -> Column:
        return (key(value) == key(get(ordered, place - 1))) | (
            key(value) == key(get(ordered, place + 1))
        )

    return let(
        sort_array(values),
        lambda ordered: F.filter(ordered, lambda x, i: has_twin(ordered, x, i)),
    )


def _count_repeated_words(words: Column) -> Column:
    """The number of words inside windows that occur twice.

    Sorting numbers is far cheaper than sorting strings. So a first sort, of each window's hash above its place,
    sets aside the windows whose hash is unique, and only the others are compared word by word.
    """

    def window(start: Column) -> list[Column]:
        return [get(words, start + step) for step in range(_WINDOW_WORDS)]

    def spelled(tagged: Column) -> Column:
        start = tagged.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        )

    firsts = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    hashed = transform(
        firsts,
        lambda _, start: shiftleft(xxhash64(*window(start)), 32).bitwiseOR(start),
    )
    suspects = _filter_duplicate_values(hashed, lambda tagged: shiftright(tagged, 32))
    repeated = _filter_duplicate_values(
        transform(suspects, spelled), lambda found: found["window"]
    )
    covered = transform(
        repeated,
        lambda found: sequence(found["start"], found["start"] + (_WINDOW_WORDS - 1)),
    )
    return size(array_distinct(flatten(covered)))
