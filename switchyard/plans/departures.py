"""Churn learnt from real departures: what was known about a subscriber on a
past date, and whether the subscriber left in the 90 days from it."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions import parse_date
from switchyard.plans.silver import SILVER_CTES_SQL, _DATE
from switchyard.plans.summaries import money

SNAPSHOTS = ("2023-10-01", "2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01")
HORIZON = 90
# Facts known before the snapshot; the id and the label are never inputs.
INPUTS = ["bills_90d", "bills_365d", "billed_365d", "unpaid_365d", "days_since_bill"]


def first_departures(events: DataFrame) -> DataFrame:
    """``(customer_id, left_on)``: each subscriber's earliest dated departure."""
    return (events.withColumn("_date", parse_date("event_date")).filter("_date IS NOT NULL AND customer_id IS NOT NULL")
            .groupBy("customer_id").agg(F.min("_date").alias("left_on")))


def churn_training_set(customers: DataFrame, billing: DataFrame, events: DataFrame, snapshots: tuple[str, ...] = SNAPSHOTS) -> DataFrame:
    """One row per snapshot date and subscriber billed before it and not yet gone.

    All features come from bills dated before the snapshot, payments not made
    by then counting as open; what happens later only decides ``churned``,
    whether the subscriber left within 90 days.  ``customers`` and ``billing``
    are silver frames.  Each subscriber's bills are summed for all snapshots in
    one aggregation, so an account with many bills costs no more than others.
    """
    columns = []
    for number, snapshot in enumerate(snapshots):
        day = F.lit(snapshot).cast("date")
        age = F.datediff(day, "billing_date")
        recent = (age > 0) & (age <= 365)
        unpaid = F.col("payment_date").isNull() | (F.col("payment_date") >= day)
        columns += [F.count_if((age > 0) & (age <= 90)).alias(f"bills_90d_{number}"), F.count_if(recent).alias(f"bills_365d_{number}"),
                    F.sum(F.when(recent, money("bill_amount"))).alias(f"billed_365d_{number}"),
                    F.count_if(recent & unpaid).alias(f"unpaid_365d_{number}"), F.min(F.when(age > 0, age)).alias(f"days_since_bill_{number}")]
    known = (billing.groupBy("customer_id").agg(*columns)
             .join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
             .join(first_departures(events), "customer_id", "left"))
    rows = F.array(*[F.struct(F.lit(s).cast("date").alias("snapshot_date"), *[F.col(f"{c}_{i}").alias(c) for c in INPUTS]) for i, s in enumerate(snapshots)])
    rows = known.select("customer_id", "left_on", F.explode(rows).alias("s")).select("customer_id", "left_on", "s.*")
    days_left = F.datediff("left_on", "snapshot_date")
    return (rows.filter(F.col("days_since_bill").isNotNull() & F.coalesce(days_left >= 0, F.lit(True)))
            .select("snapshot_date", "customer_id", "bills_90d", "bills_365d", F.coalesce("billed_365d", F.lit(0)).cast("double").alias("billed_365d"),
                    "unpaid_365d", "days_since_bill", F.coalesce(days_left < HORIZON, F.lit(False)).alias("churned")))


def train_outcome_model(rows: DataFrame, path: str) -> PipelineModel:
    """Fit boosted trees on ``churn_training_set`` rows, save them to the new folder ``path`` and load them from there."""
    labelled = rows.withColumn("label", F.col("churned").cast("double"))
    steps = [VectorAssembler(inputCols=INPUTS, outputCol="features"), GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7)]
    Pipeline(stages=steps).fit(labelled).save(path)
    return PipelineModel.load(path)


def score_outcomes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(customer_id, churned, churn_probability)`` for each row."""
    return model.transform(rows).select("customer_id", "churned", vector_to_array("probability")[1].alias("churn_probability"))


# DuckDB statement over the raw tables.
CHURN_TRAINING_SET_SQL = SILVER_CTES_SQL + f"""
, s AS (SELECT unnest([{', '.join(f"DATE '{d}'" for d in SNAPSHOTS)}]) AS d),
e AS (SELECT customer_id, {_DATE.format(c='event_date')} AS event_date FROM churn_events)
SELECT s.d AS snapshot_date, b.customer_id, count(*) FILTER (b.billing_date >= s.d - 90) AS bills_90d,
       count(*) FILTER (b.billing_date >= s.d - 365) AS bills_365d,
       coalesce(sum(bill_amount) FILTER (b.billing_date >= s.d - 365), 0) AS billed_365d,
       count(*) FILTER (b.billing_date >= s.d - 365 AND (payment_date IS NULL OR payment_date >= s.d)) AS unpaid_365d,
       s.d - max(b.billing_date) AS days_since_bill,
       EXISTS (SELECT 1 FROM e WHERE e.customer_id = b.customer_id AND event_date >= s.d AND event_date < s.d + {HORIZON}) AS churned
FROM sb b JOIN s ON b.billing_date < s.d
WHERE b.customer_id IN (SELECT customer_id FROM sc)
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.customer_id = b.customer_id AND event_date < s.d)
GROUP BY s.d, b.customer_id"""
