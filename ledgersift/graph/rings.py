"""Detect rings of accounts connected by shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.columns import named
from ledgersift.operators.components import connected_components
from ledgersift.operators.lookup import lookup
from ledgersift.sources.scratch import materialise
from ledgersift.sources.tables import deduplicate_transactions

# Only valid device IDs link accounts; placeholders such as N/A are ignored.
DEVICE_PREFIX = "DEV-"


def device_rings(transactions: DataFrame) -> DataFrame:
    """Return one row per ring member, with the ring's ID, size, shared device count and confirmed anomaly count.

    A ring is identified by its minimum account ID. Accounts sharing a device are linked only to that device's
    minimum account ID, so a device with n accounts produces n - 1 edges.
    """
    usage = transactions.where(
        f"account_id IS NOT NULL AND startswith(device_id, '{DEVICE_PREFIX}')"
    )
    usage = materialise(usage.select("account_id", "device_id").distinct(), "usage")
    device_stats = usage.groupBy("device_id").agg(
        *named(first_user="min(account_id)", users="count(*)")
    )
    shared_devices = materialise(
        device_stats.where("users > 1").drop("users"), "devices"
    )
    links = lookup(usage, shared_devices, ["device_id"], ["account_id"]).where(
        "account_id != first_user"
    )
    edges = materialise(
        links.selectExpr("account_id AS a", "first_user AS b").distinct(), "links"
    )
    members = connected_components(edges)

    anomalies = deduplicate_transactions(
        transactions.where("true_label = 1 AND account_id IS NOT NULL"), "account_id"
    )
    account_stats = (
        shared_devices.selectExpr(
            "first_user AS node", "1 AS devices", "0 AS anomalies"
        )
        .union(anomalies.selectExpr("account_id", "0", "1"))
        .groupBy("node")
        .agg(*named(devices="sum(devices)", anomalies="sum(anomalies)"))
    )
    ring_stats = (
        members.join(account_stats, "node", "left")
        .groupBy("component")
        .agg(
            *named(ring_id="min(node)", ring_accounts="count(*)"),
            *named(shared_devices="sum(devices)", ring_anomalies="sum(anomalies)"),
        )
    )
    enriched_df = lookup(
        members, materialise(ring_stats, "rings"), ["component"], ["node"]
    )
    return enriched_df.selectExpr(
        "node AS account_id",
        "ring_id",
        "ring_accounts",
        "shared_devices",
        "ring_anomalies",
    )
