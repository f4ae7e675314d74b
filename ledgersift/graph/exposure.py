"""Propagate risk from confirmed fraud across the bipartite account-merchant graph.

A node's risk is half its own confirmed anomaly rate plus half the mean risk of its neighbours, weighted
by transaction count. The two sides are updated alternately using successive over-relaxation (SOR), which on a
bipartite graph converges in about half as many steps as plain iteration (Young, 1954).
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Observation

from ledgersift.functions.columns import derive, double, named, union_all
from ledgersift.operators.slices import slice_by
from ledgersift.session import run_in_parallel
from ledgersift.sources.scratch import materialise_with_cleanup, materialise
from ledgersift.sources.tables import deduplicate_transactions

NEIGHBOUR_WEIGHT = 0.5
RELAXATION = 2 / (1 + math.sqrt(1 - NEIGHBOUR_WEIGHT**2))
# Once no correction exceeds this tolerance, all risk scores are within 1e-8 of the solution.
CONVERGENCE_TOLERANCE = 8e-9

_COUNT_COLUMNS = ("weight", "anomalies")


def network_risk(transactions: DataFrame) -> DataFrame:
    """Return one row per account and per merchant, with its ``transactions``, ``base_risk`` and ``risk``."""
    return materialise_with_cleanup(
        transactions.sparkSession, "risks", lambda: _propagate_risk(transactions)
    )


def _propagate_risk(transactions: DataFrame) -> DataFrame:
    valid_df = transactions.where("account_id IS NOT NULL AND merchant IS NOT NULL")
    grouped = deduplicate_transactions(
        valid_df, "account_id", "merchant", "true_label"
    ).groupBy("account_id", "merchant")
    edges = materialise(
        grouped.agg(*named(weight="count(*)", anomalies="count_if(true_label = 1)")),
        "edges",
    )
    side, other = sides = run_in_parallel(
        edges.sparkSession,
        lambda: _BipartiteSide(
            "account",
            edges.selectExpr(
                "account_id AS node", "merchant AS neighbour", *_COUNT_COLUMNS
            ),
        ),
        lambda: _BipartiteSide(
            "merchant",
            edges.selectExpr(
                "merchant AS node", "account_id AS neighbour", *_COUNT_COLUMNS
            ),
        ),
    )
    try:
        while max(side.last_correction, other.last_correction) > CONVERGENCE_TOLERANCE:
            side.relax_towards(other)
            side, other = other, side
    finally:
        for side in sides:
            side.links.rows.unpersist()
    return union_all(
        *(
            side.nodes.selectExpr(f"'{side.node_type}' AS node_type", "*")
            for side in sides
        )
    )


class _BipartiteSide:
    """One side of the graph (accounts or merchants), with its current risk scores and edges to the other side."""

    def __init__(self, node_type: str, edges: DataFrame):
        self.node_type = node_type
        self.last_correction = math.inf
        totals = edges.groupBy("node").agg(
            *named(transactions="sum(weight)", base_risk="sum(anomalies) / sum(weight)")
        )
        self.nodes = materialise(derive(totals, risk="base_risk"), "risks")
        sliced_edges = slice_by(edges.drop("anomalies"), ["neighbour"], ["node"])
        # Repartition and persist the edges once for all joins, so each iteration shuffles only the risk scores.
        self.links = replace(
            sliced_edges,
            rows=sliced_edges.rows.repartition(*sliced_edges.cuts.partition).persist(),
        )

    def relax_towards(self, other: _BipartiteSide) -> None:
        """Apply one over-relaxation step using the other side's current risk scores."""
        joined_df = self.links.attach(
            other.nodes.selectExpr("node AS neighbour", "risk")
        ).rows
        node_aggs = {
            name: f"max({name})" for name in ("transactions", "base_risk", "risk")
        }
        totals = (
            union_all(
                self.nodes, joined_df.selectExpr("node", "weight * risk AS heard")
            )
            .groupBy("node")
            .agg(*named(**node_aggs, heard="sum(heard)"))
        )
        correction = f"({1 - NEIGHBOUR_WEIGHT}D * base_risk + {NEIGHBOUR_WEIGHT}D * heard / transactions - risk)"
        observation = Observation()
        observed_df = totals.observe(
            observation, *named(largest=f"coalesce(max(abs({correction})), 0D)")
        )
        updated_df = derive(
            observed_df,
            risk=f"least(greatest(risk + {double(RELAXATION)} * {correction}, 0D), 1D)",
        )
        self.nodes = materialise(updated_df.drop("heard"), "risks")
        self.last_correction = observation.get["largest"]
