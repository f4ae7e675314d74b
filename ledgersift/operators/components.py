"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest hashed priority that it is known to be connected
to, and rewrites the edges between the merged nodes. The graph shrinks by a constant factor in
expectation, so even a long chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
Edges in the same partition are contracted locally, which saves iterations and avoids grouping edges
by node, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, named
from ledgersift.operators.arrow import single
from ledgersift.operators.lookup import lookup
from ledgersift.sources.scratch import materialise

BATCHES_PER_MERGE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the string or integer columns ``a`` and ``b`` to a representative node, ``component``."""
    mappings = []
    node_type = edges.schema["a"].dataType.simpleString()
    for iteration in count():
        prioritised_df = derive(
            edges.select("a", "b"),
            a_priority=f"xxhash64(a, {iteration})",
            b_priority=f"xxhash64(b, {iteration})",
        )
        candidates_df = prioritised_df.mapInArrow(
            _merge_locally, f"node {node_type}, component {node_type}, priority bigint"
        )
        mapping_df = candidates_df.groupBy("node").agg(
            *named(component="min(struct(priority, component)).component")
        )
        mappings.append(materialise(mapping_df, "merges"))
        relabelled_df = _relabel_nodes(
            _relabel_nodes(edges, "a", "b", mappings[-1]), "b", "a", mappings[-1]
        )
        remaining_df = relabelled_df.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialise(remaining_df.distinct(), "edges")
        if edges.isEmpty():
            break
    components_df = mappings.pop()
    while mappings:
        components_df = materialise(
            _relabel_nodes(mappings.pop(), "component", "node", components_df),
            "components",
        )
    return components_df.select("node", "component")


def _relabel_nodes(
    df: DataFrame, column: str, other_column: str, mapping_df: DataFrame
) -> DataFrame:
    labels_df = mapping_df.selectExpr(f"node AS {column}", "component AS merged")
    return derive(
        lookup(df, labels_df, [column], [other_column]),
        **{column: f"coalesce(merged, {column})"},
    ).drop("merged")


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            [single(edges["a"]), single(edges["b"])]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[codes] = np.concatenate(
            [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
        )
        order = np.argsort(priority)
        roots = order[
            _label_components(*np.split(np.argsort(order)[codes], 2), len(order))
        ]
        node_ids = endpoints.dictionary
        yield pa.record_batch(
            {
                "node": node_ids.take(order),
                "component": node_ids.take(roots),
                "priority": priority[roots],
            }
        )


def _label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest node index in its component."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
