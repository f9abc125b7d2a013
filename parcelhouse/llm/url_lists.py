"""URL filters that change over time: each capture is judged by the lists as they stood when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat_ws,
    expr,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    split,
    struct,
    xxhash64,
)

from parcelhouse.llm.runtime import unpack_row, store, pack_row
from parcelhouse.operators.joins import SkewedKey, lookup
from parcelhouse.operators.ordered import OrderedGroups, next_value, running_max

# What an entry can do. Of several for one pattern and instant, the last named here wins.
ACTIONS = ("remove", "allow", "block")

# Scheme, user, host (group 1), port and path (group 2). All but the host may be missing.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_MIN_SLICE_EVENTS = 50


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, steps: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), steps)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries ``(pattern, action, category, listed_at, expires_at)`` into disjoint intervals per pattern.

    A pattern is a domain, which covers its subdomains, with an optional path, which covers what lies below it. An
    entry holds from ``listed_at`` until the pattern's next entry or its ``expires_at``, whichever comes first. The
    result has ``pattern``, ``action``, ``category``, ``valid_from``, ``valid_to`` (excluded; null while it lasts) and
    the pattern's numbers of ``labels`` and path ``steps``. Entries without a host, time or known action are ignored.
    """
    labels = _host_labels(col("pattern"))
    steps = _path_segments(col("pattern"))
    usable = entries.select(
        _build_pattern(labels, steps).alias("pattern"),
        size(labels).alias("labels"),
        size(steps).alias("steps"),
        col("listed_at").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
            col("expires_at").isNull().alias("lasts"),
            "expires_at",
            "action",
            "category",
        ).alias("entry"),
    ).where("labels > 0 AND valid_from IS NOT NULL AND entry.strength > 0")
    decided = usable.groupBy("pattern", "labels", "steps", "valid_from").agg(
        F.max("entry").alias("entry")
    )
    history = OrderedGroups.of(decided, ["pattern"], ["valid_from"]).with_columns(
        superseded=next_value("valid_from")
    )
    ended = history.rows.withColumn("valid_to", least("superseded", "entry.expires_at"))
    active = ended.where(
        "entry.action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )
    return active.select(
        "pattern",
        "entry.action",
        "entry.category",
        "valid_from",
        "valid_to",
        "labels",
        "steps",
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture ``(url, fetched_at)`` by the ``entries`` (see ``validity_intervals``) valid at that time.

    Of the entries that cover a URL, the one with the longest host decides, then the one with the longest path; so an
    ``allow`` can carve an exception out of a blocked domain. Adds the ``host``, the deciding ``pattern`` with its
    ``category``, ``action``, ``valid_from`` and ``valid_to``, and whether the capture is ``blocked``. Scheme, user,
    port, query, fragment and the host's case do not matter. Only built-in functions are used.

    A capture without a host or a time matches nothing and is not blocked. Long URLs are read whole. Every row stays,
    repeated ones too. Columns named like the added ones are replaced and all others pass untouched. Without entries
    nothing is blocked, and no captures give no rows.
    """
    intervals = store(build_validity_intervals(entries), "list-intervals").rows
    rows = captures.select(pack_row(), struct("url", "fetched_at").alias("capture"))
    matches = _as_of_join(
        _match_patterns(rows.select("capture").distinct(), intervals), intervals
    )
    verdicts = matches.groupBy("capture").agg(
        expr("max_by(entry, (entry.labels, entry.steps)) AS entry")
    )
    return unpack_row(
        lookup(rows, "capture", verdicts, "capture", entry="entry"),
        nullif(concat_ws(".", _host_labels(col("capture.url"))), lit("")).alias("host"),
        *[
            f"entry.{name}"
            for name in ("pattern", "category", "action", "valid_from", "valid_to")
        ],
        col("entry.action").eqNullSafe("block").alias("blocked"),
    )


def _match_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each ``capture`` with every listed ``pattern`` that covers it. No pattern is deeper than the deepest entry."""
    most_labels, most_steps = (
        found or 0 for found in intervals.agg(F.max("labels"), F.max("steps")).first()
    )
    url = col("capture.url")
    parts = captures.select(
        "capture", _host_labels(url).alias("labels"), _path_segments(url).alias("steps")
    )
    parts = parts.where("size(labels) > 0 AND capture.fetched_at IS NOT NULL")
    domains = parts.selectExpr(
        "*",
        f"explode(sequence(1, least(size(labels), {max(1, most_labels)}))) AS kept_labels",
    )
    paths = domains.selectExpr(
        "*", f"explode(sequence(0, least(size(steps), {most_steps}))) AS kept_steps"
    )
    pattern = _build_pattern(
        expr("slice(labels, -kept_labels, kept_labels)"),
        expr("slice(steps, 1, kept_steps)"),
    )
    probes = paths.select("capture", pattern.alias("pattern")).withColumn(
        "code", xxhash64("pattern")
    )
    listed = store(
        intervals.select(xxhash64("pattern").alias("code")).distinct(),
        "listed-patterns",
    )
    marked = lookup(
        probes,
        SkewedKey(probes, "code", spread_by="capture"),
        listed.for_join(),
        "code",
        listed="code",
    )
    return marked.where("listed IS NOT NULL").select("capture", "pattern")


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """The probes whose pattern was listed at their time, each with that ``entry``.

    Intervals and probes are merged into one timeline per pattern, along which the latest interval is carried. So
    a probe never meets the pattern's other intervals, and the timeline of a dominant host is walked in slices.
    """
    entry = struct(
        "valid_from", "valid_to", "pattern", "action", "category", "labels", "steps"
    )
    starts = intervals.select(
        "pattern", col("valid_from").alias("at"), entry.alias("starting")
    )
    visits = probes.selectExpr(
        "pattern", "capture.fetched_at AS at", "xxhash64(capture) AS visit", "capture"
    )
    # An interval has no ``visit``, and null sorts first, so it already holds at its very first instant.
    events = starts.unionByName(visits, allowMissingColumns=True)
    timeline = OrderedGroups.of(
        events, ["pattern"], ["at", "visit"], smallest_slice=_MIN_SLICE_EVENTS
    )
    carried = timeline.with_columns(entry=running_max("starting")).rows
    is_valid = "entry IS NOT NULL AND (entry.valid_to IS NULL OR at < entry.valid_to)"
    return carried.where(f"visit IS NOT NULL AND {is_valid}").select("capture", "entry")
