"""Distributed connected components for graphs too large for a single machine.

This follows the alternating large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which take roughly logarithmically many iterations in
the longest path length. Each task also contracts its local edges, which saves iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.skew import salted_join
from meterflow.sinks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given id pairs, return each ``node`` with its ``root``, the minimum id in its component.

    Roots themselves get no row. Every iteration is checkpointed to shared storage, so losing an
    executor recomputes at most one iteration.
    """
    parent_edges = edges.toDF("node", "parent")
    while True:
        # Contract before the shuffle so a high-degree node keeps only one edge per batch.
        partitioned = _contract_local_components(parent_edges).repartition("node")
        parent_edges = materialize(_contract_local_components(partitioned))
        if _has_converged(parent_edges):
            return parent_edges.withColumnRenamed("parent", "root")
        parent_edges = _shortcut_edges(parent_edges)


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Within each batch of edges, point every node directly at the minimum reachable node.

    Sorting makes the batches deterministic, so a retried task produces identical edges.
    """

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, endpoints = np.unique(batch.to_numpy().ravel(), return_inverse=True)
            endpoints = endpoints.reshape(-1, 2)
            labels = np.arange(len(ids))
            while (labels[endpoints[:, 0]] != labels[endpoints[:, 1]]).any():
                np.minimum.at(
                    labels, labels[endpoints].max(axis=1), labels[endpoints].min(axis=1)
                )
                while (labels != labels[labels]).any():
                    labels = labels[labels]
            is_child = ids != ids[labels]
            yield pd.DataFrame({"node": ids[is_child], "parent": ids[labels][is_child]})

    sorted_edges = edges.sortWithinPartitions("node", "parent")
    return sorted_edges.mapInPandas(contract_batches, "node bigint, parent bigint")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: no node has multiple parents, and no parent has any."""
    node_roles = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    violates_star = "sum(is_child) > 0 AND count(*) > 1 AS unsettled"
    return (
        node_roles.groupBy("id").agg(F.expr(violates_star)).where("unsettled").isEmpty()
    )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Attach each node's other parents to its minimum parent, then pointer-jump one level."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    merged = edges.join(min_parents, "node").selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    with_grandparents = salted_join(
        merged, min_parents.toDF("parent", "above"), "left", ["parent"]
    )
    return with_grandparents.selectExpr("node", "nvl(above, parent) AS parent")
