"""Per-customer summaries of the child tables.

The gold reports are defined over customers joined to ratings, bills, plans
and devices, and their sums and counts run over *every combination* of the
joined rows.  Building those combinations costs ratings x bills x devices rows
per customer - for the largest account, billions.  Instead each child table
is summarised once per ``customer_id`` (a map-side-combined aggregate, so hot
accounts are cheap), the summaries are joined one row per id, and each figure
is scaled by the row counts of the other sides: with ``x' = max(x, 1)`` for a
left join, a sum over the combinations of one customer row equals the child's
own sum times the other children's ``x'``.

Money is summed as ``DECIMAL(38, 6)``, so totals are exact and do not depend
on partitioning or task order; they are turned into doubles at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"


# No bill reaches this amount; one that does is a typing error.
ABSURD_AMOUNT = 1e15


def money(c: str | Column) -> Column:
    """An amount as an exact decimal; NULL from ``ABSURD_AMOUNT`` on, so that one typing error cannot stop or drown a total."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(col) < ABSURD_AMOUNT, col.try_cast(MONEY))


def at_least_one(c: str) -> Column:
    """``max(x, 1)``: the rows a left join keeps for a side with ``x`` matches."""
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1))


def zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def ratings_by_customer(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("r_rows"),
        F.sum("rating").alias("r_sum"),
        F.count("rating").alias("r_count"),
        F.count_if(F.col("rating") <= 2).alias("r_low"),
        F.count_if(F.col("rating") >= 4).alias("r_high"),
    )


def bills_by_customer(billing: DataFrame) -> DataFrame:
    return billing.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("b_rows"),
        F.count("billing_id").alias("b_ids"),
        F.count("payment_date").alias("b_paid"),
        F.sum(money("bill_amount")).alias("b_amount"),
        F.count("bill_amount").alias("b_amounts"),
        F.min("billing_date").alias("b_first_billing"),
        F.max("payment_date").alias("b_last_payment"),
    )


def devices_by_customer(devices: DataFrame) -> DataFrame:
    return devices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("d_rows"),
        F.count("imei_tac").alias("d_codes"),
    )


def plans_by_tier(plans: DataFrame) -> DataFrame:
    return plans.groupBy("tier").agg(
        F.count(F.lit(1)).alias("p_rows"),
        F.count_if(F.col("voice_service") == "Yes").alias("p_voice"),
        F.count_if(F.col("mobile_data") == "Yes").alias("p_mobile"),
    )


def customer_groups(customers: DataFrame, keys: list[str]) -> DataFrame:
    """Customer rows grouped by ``keys`` (which include ``customer_id``), with
    the number of rows and of suspended rows in each group.  Map-side
    combined, so an id repeated in a large share of rows stays cheap."""
    return customers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("c_rows"),
        F.count_if(F.col("system_status") == "Suspended").alias("c_suspended"),
    )


def product(*cols: Column) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out * c
    return out


@dataclass
class Summaries:
    """Per-customer summaries computed once and shared by several reports.

    A whole gold refresh reads each child table once instead of once per
    report; ``materialise`` (for example, a write to the checkpoint folder
    and a read back) fixes each summary so later reports reuse it.

    ``children`` then holds the first three side by side, one row per
    ``customer_id``: a report that needs them all sorts one table, not three.
    """

    ratings: DataFrame
    bills: DataFrame
    devices: DataFrame
    plans: DataFrame | None
    children: DataFrame | None = None

    @classmethod
    def of(cls, ratings: DataFrame, billing: DataFrame, devices: DataFrame, plans: DataFrame,
           materialise: Callable[[DataFrame, str], DataFrame] | None = None) -> "Summaries":
        keep = materialise or (lambda df, name: df)
        sm = cls(keep(ratings_by_customer(ratings), "ratings"), keep(bills_by_customer(billing), "bills"),
                 keep(devices_by_customer(devices), "devices"), keep(plans_by_tier(plans), "plans"))
        if materialise:
            rows = sm.ratings.unionByName(sm.bills, allowMissingColumns=True).unionByName(sm.devices, allowMissingColumns=True)
            # Each column has a value in one row of an id at most.
            sm.children = keep(rows.groupBy("customer_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "customer_id"]), "children")
        return sm

    def join_children(self, groups: DataFrame) -> DataFrame:
        """``groups`` left-joined to the ratings, bills and devices of their ``customer_id``."""
        if self.children is not None:
            return groups.join(self.children, "customer_id", "left")
        return (groups.join(self.ratings, "customer_id", "left").join(self.bills, "customer_id", "left")
                .join(self.devices, "customer_id", "left"))
