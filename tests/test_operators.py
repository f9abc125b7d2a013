import heapq
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from parcelhouse.operators import graphs, ordered
from parcelhouse.operators.changes import collapse_signed, latest_per_key
from parcelhouse.operators.distribution import (
    distribution_by_day,
    distribution_by_dimension,
)
from parcelhouse.operators.joins import SkewedKey, lookup, deduplicate_by_key
from parcelhouse.operators.sketches import rolling_distinct
from parcelhouse.workspace import materialize
from tests.support import assert_rows, get_physical_plan, settings, treated_as_large

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return materialize(
        spark.range(30_000, numPartitions=8).selectExpr("id", key_expr), "lopsided"
    )


def test_lookup_uses_highest_id_even_if_value_is_null(spark):
    lookup_df = spark.createDataFrame(
        [(1, "a", "old"), (2, "a", None), (3, "b", "x"), (4, None, "y")],
        "id int, k string, v string",
    )
    df = spark.createDataFrame([("a",), ("b",), ("B",), (None,)], "k string")
    joined_df = lookup(df, "k", deduplicate_by_key(lookup_df, "k", "v"), "k", v="v")
    assert_rows(joined_df, [("a", None), ("b", "x"), ("B", None), (None, None)])


def test_salting_distributes_hot_and_null_keys_across_partitions(spark, lopsided):
    lookup_df = spark.range(30_000).selectExpr("id", "id * 2 AS doubled")
    with treated_as_large(), settings(spark, FORCE_SHUFFLE_CONF):
        assert set(SkewedKey(lopsided, "key").hot_values()) == {7, None}
        joined_df = lookup(
            lopsided, SkewedKey(lopsided, "key"), lookup_df, doubled="doubled"
        )
        assert max_partition_fraction(joined_df) < 0.25
        assert (
            joined_df.where("doubled <=> key * 2").count()
            == joined_df.count()
            == 30_000
        )


def test_aqe_splits_skewed_join_with_deduplicated_lookup_table(spark, lopsided):
    lookup_df = deduplicate_by_key(
        spark.range(30_000).selectExpr("id", "id AS key", "id AS value"), "key", "value"
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, {**FORCE_SHUFFLE_CONF, **skew_join_conf}):
        joined_df = lookup(
            lookup(lopsided, "key", lookup_df, "key", one="value"),
            "key",
            lookup_df,
            "key",
            other="value",
        )
        assert len(joined_df.collect()) == 30_000
        assert (
            get_physical_plan(joined_df).split("Initial Plan")[0].count("skew=true")
            == 2
        )


def test_window_functions_are_exact_across_slices(spark):
    rng = random.Random(1)
    keys = ["hot", "hot", None, "warm", *map(str, range(3))]
    rows = [
        (rng.choice(keys), index, rng.choice([None, *range(-5, 6)]))
        for index in range(900)
    ]
    rows += [("hot", None, 1), ("alone", 5, None)]
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: -1 if row[1] is None else row[1],
        )
        values = [row[2] for row in group]
        running_sums = list(accumulate(value or 0 for value in values))
        for index, row in enumerate(group):
            non_null_values = [
                value for value in values[: index + 1] if value is not None
            ]
            max_and_min = max(non_null_values, default=None), min(
                non_null_values, default=None
            )
            expected.append(
                (
                    *row,
                    index + 1,
                    running_sums[index],
                    *max_and_min,
                    [None, *values][index],
                    [*values, None][index + 1],
                )
            )

    with treated_as_large():
        groups = ordered.OrderedGroups.of(
            spark.createDataFrame(rows, "key string, at int, v int"), ["key"], ["at"]
        )
    result = groups.with_columns(
        place=ordered.position(),
        total=ordered.running_sum(expr("coalesce(v, 0)")),
        greatest=ordered.running_max("v"),
        least=ordered.running_min("v"),
        before=ordered.previous_value("v"),
        after=ordered.next_value("v"),
    )
    assert groups.is_sliced
    assert_rows(result.rows, expected)


def test_hot_group_is_split_across_partitions(spark, lopsided):
    with treated_as_large(), settings(
        spark, {**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        numbered_df = (
            ordered.OrderedGroups.of(lopsided, ["key"], ["id"])
            .with_columns(place=ordered.position())
            .rows
        )
        assert max_partition_fraction(numbered_df) < 0.12
        assert numbered_df.where("key = 7 AND place = id div 3 + 1").count() == 10_000


def test_global_row_numbers_are_contiguous_and_partitions_are_balanced(spark, lopsided):
    numbered_df = ordered.with_global_row_number(lopsided, ["key", "id"], "row_no")
    rows = numbered_df.collect()
    assert [row.row_no for row in rows] == list(range(1, 30_001))
    assert rows == sorted(rows, key=lambda row: (row.key is not None, row.key, row.id))
    assert max_partition_fraction(numbered_df) < 0.2


def test_latest_per_key_treats_null_ordering_value_as_oldest(spark):
    changes_df = spark.createDataFrame(
        [(1, None, "a"), (1, 2, None), (1, 1, "b"), (2, None, "c")],
        "id int, at int, v string",
    )
    assert_rows(
        latest_per_key(changes_df, ["id"], "at"), [(1, 2, None), (2, None, "c")]
    )


def test_collapse_signed_cancels_versions_with_opposite_signs(spark):
    entries = [
        (1, "a", 1),
        (1, "a", -1),
        (1, "b", 1),
        (1, "b", 1),
        (1, "c", -1),
        (2, "a", 1),
        (2, "a", -1),
    ]
    changes_df = spark.createDataFrame(
        [*entries, (3, "", 1), (3, "z", 1)], "id int, version string, sign int"
    )
    assert_rows(collapse_signed(changes_df, ["id"]), [(1, "b", 2, 1), (3, "z", 1, 2)])


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[st.sampled_from([None, 1, 2, 3])] * 3), max_size=40))
def test_distribution_by_day_matches_python_reference(spark, rows):
    expected = []
    for day in {row[0] for row in rows} - {None}:
        stats = []
        for dimension in (1, 2):
            counts = Counter(row[dimension] for row in rows if row[0] == day).values()
            stats += [
                max(counts),
                min(counts),
                float(int(sum(counts) / len(counts) + 0.5)),
            ]
        expected.append((day, sum(counts), *stats))
    df = spark.createDataFrame(rows, "day int, a int, b int")
    assert_rows(
        distribution_by_day(
            df, "day", {"a": "a", "b": "b"}, ["max", "min", "avg"], with_total=True
        ),
        expected,
    )


def test_mixed_type_dimensions_break_ties_by_native_sort_order(spark):
    df = spark.createDataFrame(
        [(1, 10, None), (1, 9, "x")], "day int, number int, word string"
    )
    result_df = distribution_by_dimension(df, "day", ["number", "word"]).select(
        "dimension", "busiest_value", "quietest_value"
    )
    assert_rows(result_df, [("number", "9", "9"), ("word", "x", "x")])


def test_connected_components_handles_chain_star_pair_and_self_loop(spark):
    edges = [
        *[(node, node + 1) for node in range(60)],
        *[(100, leaf) for leaf in range(101, 150)],
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    members = defaultdict(set)
    for node, component in graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(61)),
        set(range(100, 150)),
        {200, 201},
        {300},
    ]


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(5)
    edges = [
        (rng.randrange(20), rng.randrange(20), rng.randint(1, 4)) for _ in range(45)
    ]
    edges += [(node, node + 1, 1) for node in range(19, 28)]
    expected = []
    for origin in (0, 3, 19, 99):
        queue, visited = [(0, 0, origin)], set()
        while queue:
            distance, hops, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                expected.append((origin, node, distance, hops))
                for _, target, length in (edge for edge in edges if edge[0] == node):
                    heapq.heappush(queue, (distance + length, hops + 1, target))
    origins_df = spark.createDataFrame([(0,), (3,), (3,), (19,), (99,)], "origin long")
    assert_rows(
        graphs.shortest_paths(
            spark.createDataFrame(edges, "source long, target long, length int"),
            origins_df,
        ),
        expected,
    )


def test_roll_up_handles_deep_hierarchies_orphans_and_cycles(spark):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 20)},
        20: 999,
        21: 20,
        22: 20,
        30: 30,
        31: 30,
    }
    parents |= {
        **{node: 40 + (node - 39) % 7 for node in range(40, 47)},
        50: 42,
        51: 50,
        52: 51,
    }

    def get_ancestor_path(node):
        ancestors = [node]
        while (
            parents[ancestors[-1]] in parents
            and parents[ancestors[-1]] not in ancestors
        ):
            ancestors.append(parents[ancestors[-1]])
        return ancestors

    expected = []
    for node in parents:
        path = get_ancestor_path(node)
        subtree = [other for other in parents if node in get_ancestor_path(other)]
        root = None if parents[path[-1]] in parents else path[-1]
        expected.append(
            (node, node, len(path) - 1, root, len(subtree) - 1, sum(subtree))
        )
    nodes_df = spark.createDataFrame(
        [(node, parent, node) for node, parent in parents.items()],
        "id long, parent long, weight long",
    )
    assert_rows(graphs.roll_up(nodes_df), expected)


def test_rolling_distinct_estimates_are_within_tolerance_and_row_counts_are_exact(
    spark,
):
    rng = random.Random(2)
    days = [
        date(1969, 12, 1) + timedelta(days=offset)
        for offset in [*rng.sample(range(90), 60), 4000]
    ]
    rows = [
        (rng.choice(days), rng.choice([1, rng.randrange(40_000)]))
        for _ in range(40_000)
    ]
    senders = defaultdict(list)
    for day, sender in rows:
        senders[day].append(sender)
    results = rolling_distinct(
        spark.createDataFrame(rows, "day date, sender long"),
        "day",
        "sender",
        [1, 7, 30],
    ).collect()
    assert sorted((row.day, row.window_days) for row in results) == [
        (day, window_days) for day in sorted(days) for window_days in (1, 7, 30)
    ]
    for end_day, window_days, row_count, estimate in results:
        window_senders = [
            sender
            for day in days
            if 0 <= (end_day - day).days < window_days
            for sender in senders[day]
        ]
        assert row_count == len(window_senders)
        assert estimate == pytest.approx(len(set(window_senders)), rel=0.03)
