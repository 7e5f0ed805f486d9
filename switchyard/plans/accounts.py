"""Subscriber account resolution: ids that share an email or a phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions import NOT_AVAILABLE
from switchyard.operators.graph import connected_components, with_component_size


def shared_contact_edges(customers: DataFrame, contacts=("customer_email", "customer_phone")) -> DataFrame:
    """Edges ``(src, dst)`` between customer ids sharing a contact value.

    Each contact value links its ids as a star around the smallest of them,
    never as all pairs, so a value shared by a large fleet of ids adds one
    edge per id.  'Not Available' and NULL link nothing.
    """
    values = None
    for contact in contacts:
        part = (customers.filter(F.col(contact).isNotNull() & (F.col(contact) != NOT_AVAILABLE))
                .select("customer_id", F.concat(F.lit(contact + ":"), F.col(contact)).alias("value")))
        values = part if values is None else values.unionByName(part)
    values = values.filter(F.col("customer_id").isNotNull()).distinct()
    centres = values.groupBy("value").agg(F.min("customer_id").alias("dst"))
    return (values.join(centres, "value")
            .select(F.col("customer_id").alias("src"), "dst")
            .filter(F.col("src") != F.col("dst")))


def linked_customer_accounts(customers: DataFrame) -> DataFrame:
    """``(customer_id, group_id, group_size)`` for every customer id: ids linked
    through shared emails or phones, directly or transitively, form a group
    named by its smallest id."""
    ids = customers.select(F.col("customer_id").alias("vertex")).filter(F.col("vertex").isNotNull())
    comps = connected_components(shared_contact_edges(customers), ids)
    return (with_component_size(comps, size="group_size")
            .select(F.col("vertex").alias("customer_id"), F.col("component").alias("group_id"),
                    "group_size"))
