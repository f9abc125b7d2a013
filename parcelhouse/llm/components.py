"""Connected components of a similarity graph with many small clusters, most of which resolve within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from parcelhouse.llm.runtime import MaterializedRows, ship_library, store
from parcelhouse.operators.graphs import connected_components

EDGES_PER_TASK = 1_000_000


def components(edges: DataFrame, num_edges: int) -> MaterializedRows:
    """Return one row per ``node`` of the binary-valued edges ``(a, b)``, with a representative node as ``component``.

    The edges are hashed into partitions of bounded size, and each partition is contracted to star graphs. If there
    are several partitions, iterative joins then merge their stars.
    """
    ship_library(edges.sparkSession)
    num_partitions = num_edges // EDGES_PER_TASK + 1
    partitioned = edges.select(
        "a", "b", pmod(xxhash64("a", "b"), num_partitions).alias("part")
    )
    stars = store(
        partitioned.groupBy("part").applyInArrow(
            _contract_to_stars, "node binary, component binary"
        ),
        "stars",
    )
    if num_partitions == 1:
        return stars
    return store(
        connected_components(stars.rows.where("node != component").toDF("a", "b")),
        "components",
    )


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Hook each root to its smallest neighbouring root and compress all paths, until no edge connects two trees."""
    nodes = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    endpoints = nodes.indices.to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes.dictionary))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table(
        {"node": nodes.dictionary, "component": nodes.dictionary.take(parent)}
    )
