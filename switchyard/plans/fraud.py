"""Suspected-fraud call reports.

Calls are matched to subscribers when either number equals a customer's
phone.  The reports that only need counts per number aggregate the calls by
number first and join the (much smaller) aggregates to the customers, so a
number placing a large share of all calls never becomes a hot join key.
Every function accepts a batch frame; the simple aggregates also accept a
streaming frame (see ``switchyard.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions import NOT_AVAILABLE, parse_utc_timestamp, seconds_between
from switchyard.operators.graph import connected_components, with_component_size
from switchyard.operators.matching import explode_distinct, join_any_of
from switchyard.plans.silver import SILVER_CTES_SQL

CALL_COLUMNS = ["caller_number", "receiver_number", "start_time", "end_time",
                "suspected_reason", "location"]
FRAUD_TABLES = {
    "fraud_customer_match": "fraudIdentification",
    "call_duration_by_reason": "average_duration_by_reason",
    "fraud_calls_by_location": "fraud_calls_by_location",
}


def matchable_customers(customers: DataFrame) -> DataFrame:
    """Silver customer rows whose phone can match a call number."""
    return customers.filter(F.col("customer_phone").isNotNull() &
                            (F.col("customer_phone") != NOT_AVAILABLE))


def fraud_customer_match(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Every (call, customer row) pair where the customer's phone is the
    caller or the receiver, compared as text: call columns, then customer
    columns.  A call between two subscribers yields a row per subscriber
    record; a self-call one row per matching record."""
    return join_any_of(calls.select(*CALL_COLUMNS), ["caller_number", "receiver_number"],
                       customers, "customer_phone", exclude=[NOT_AVAILABLE])


def call_durations(calls: DataFrame) -> DataFrame:
    """Calls with ``duration`` in whole seconds (end minus start, both read as
    UTC ``yyyy-MM-dd HH:mm:ss``; NULL when either fails)."""
    return calls.withColumn("duration", seconds_between(parse_utc_timestamp("start_time"),
                                                        parse_utc_timestamp("end_time")))


def call_duration_by_reason(calls: DataFrame) -> DataFrame:
    """Mean call duration in seconds per exact reason text (NULL its own group)."""
    return (call_durations(calls).groupBy("suspected_reason")
            .agg(F.avg("duration").alias("avg")))


def fraud_calls_by_location(calls: DataFrame) -> DataFrame:
    """Calls per exact location text; the NULL-location group reports 0,
    because the count is of non-NULL locations."""
    return calls.groupBy("location").agg(F.count("location").alias("no_of_fraud_calls"))


def fraud_calls_hourly_by_location(calls: DataFrame) -> DataFrame:
    """Calls per location and UTC clock hour of the call start; calls without
    a readable start time are left out."""
    return (calls.withColumn("event_time", parse_utc_timestamp("start_time"))
            .filter(F.col("event_time").isNotNull())
            .groupBy("location", F.window("event_time", "1 hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("calls"))
            .select("location", F.col("hour.start").alias("window_start"), "calls"))


def call_duration_quantiles_by_reason(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of call duration per
    reason, with the exact number of known durations."""
    return (call_durations(calls).filter(F.col("duration").isNotNull())
            .groupBy("suspected_reason")
            .agg(F.count("duration").alias("calls"),
                 F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("suspected_reason", "calls", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_callers_by_location(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct calling numbers per exact location text
    (HyperLogLog++, relative standard error ``rsd``)."""
    return calls.groupBy("location").agg(
        F.approx_count_distinct("caller_number", rsd).alias("distinct_callers"))


def customer_fraud_exposure(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id matching any call: calls placed (its phone is the
    caller), calls received (its phone is the receiver) and distinct reasons
    over both.  Repeated customer rows do not multiply the counts.

    Calls are first counted per (number, reason) - a map-side-combined
    aggregate - and only those counts are joined to the id's phones.
    """
    phones = (matchable_customers(customers).select("customer_id", F.col("customer_phone").alias("number"))
              .distinct())
    placed = (calls.filter(F.col("caller_number").isNotNull())
              .groupBy(F.col("caller_number").alias("number"), "suspected_reason")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit("made")))
    received = (calls.filter(F.col("receiver_number").isNotNull())
                .groupBy(F.col("receiver_number").alias("number"), "suspected_reason")
                .agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit("received")))
    matched = placed.unionByName(received).join(phones, "number")
    return matched.groupBy("customer_id").agg(
        F.sum(F.when(F.col("side") == "made", F.col("n")).otherwise(0)).cast("bigint").alias("calls_made"),
        F.sum(F.when(F.col("side") == "received", F.col("n")).otherwise(0)).cast("bigint")
        .alias("calls_received"),
        F.count_distinct("suspected_reason").alias("distinct_reasons"))


def fraud_reason_by_segment(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Matched (call, customer row) pairs per (value_segment, reason).

    Equals grouping ``fraud_customer_match`` without building it: calls are
    counted per (number, reason), customer rows per (phone, segment), and
    the two counts multiplied per matching number.
    """
    per_number = (explode_distinct(calls, ["caller_number", "receiver_number"], "number",
                                   exclude=[NOT_AVAILABLE])
                  .groupBy("number", "suspected_reason").agg(F.count(F.lit(1)).alias("n_calls")))
    per_phone = (matchable_customers(customers)
                 .groupBy(F.col("customer_phone").alias("number"), "value_segment")
                 .agg(F.count(F.lit(1)).alias("n_rows")))
    return (per_number.join(per_phone, "number")
            .groupBy("value_segment", "suspected_reason")
            .agg(F.sum(F.col("n_calls") * F.col("n_rows")).cast("bigint").alias("matched_calls")))


def top_callers(calls: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` calling numbers with the most calls (ties by number), with
    their distinct receivers and sorted distinct reasons.

    Calls are counted per number (map-side combined) and the top ``k`` taken
    with a per-partition top-k; only then are receivers and reasons gathered,
    for those ``k`` numbers alone (a broadcast of at most ``k`` rows).
    """
    counts = (calls.filter(F.col("caller_number").isNotNull())
              .groupBy("caller_number").agg(F.count(F.lit(1)).alias("call_count")))
    top = counts.orderBy(F.desc("call_count"), F.asc("caller_number")).limit(k)
    details = (calls.join(F.broadcast(top.select("caller_number")), "caller_number", "left_semi")
               .groupBy("caller_number")
               .agg(F.count_distinct("receiver_number").alias("distinct_receivers"),
                    F.array_sort(F.collect_set("suspected_reason")).alias("reasons")))
    # At most k rows reach this single-partition window.
    ranked = top.join(F.broadcast(details), "caller_number").select(
        F.row_number().over(Window.orderBy(F.desc("call_count"), F.asc("caller_number")))
        .cast("int").alias("rank"),
        "caller_number", "call_count", "distinct_receivers", "reasons")
    return ranked


def call_graph_components(calls: DataFrame) -> DataFrame:
    """Call rings: every phone number with the smallest number (as text)
    reachable from it through calls in either direction, and the ring size."""
    vertices = (calls.select(F.col("caller_number").alias("vertex"))
                .unionByName(calls.select(F.col("receiver_number").alias("vertex"))))
    comps = connected_components(calls, vertices, src="caller_number", dst="receiver_number")
    return (with_component_size(comps)
            .select(F.col("vertex").alias("number"), "component", "size"))


# DuckDB statements over the raw tables.
FRAUD_CUSTOMER_MATCH_SQL = SILVER_CTES_SQL + """
SELECT c.caller_number, c.receiver_number, c.start_time, c.end_time, c.suspected_reason, c.location,
       sc.customer_id, sc.full_name, sc.customer_email, sc.customer_phone, sc.dob, sc.system_status,
       sc.connection_type, sc.value_segment
FROM calls c JOIN sc ON (c.caller_number = sc.customer_phone OR c.receiver_number = sc.customer_phone)
WHERE sc.customer_phone <> 'Not Available'"""

_TS = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
       "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")

CALL_DURATION_BY_REASON_SQL = f"""
SELECT suspected_reason, avg(epoch({_TS.format(c='end_time')}) - epoch({_TS.format(c='start_time')})) AS avg
FROM calls GROUP BY suspected_reason"""

FRAUD_CALLS_BY_LOCATION_SQL = """
SELECT location, count(location) AS no_of_fraud_calls FROM calls GROUP BY location"""

FRAUD_CALLS_HOURLY_BY_LOCATION_SQL = f"""
SELECT location, date_trunc('hour', {_TS.format(c='start_time')}) AS window_start, count(*) AS calls
FROM calls WHERE {_TS.format(c='start_time')} IS NOT NULL GROUP BY ALL"""

CUSTOMER_FRAUD_EXPOSURE_SQL = SILVER_CTES_SQL + """
, ids AS (SELECT DISTINCT customer_id, customer_phone FROM sc WHERE customer_phone <> 'Not Available'),
made AS (SELECT i.customer_id, c.suspected_reason, c.rid FROM (SELECT *, row_number() OVER () AS rid FROM calls) c
         JOIN ids i ON c.caller_number = i.customer_phone),
recv AS (SELECT i.customer_id, c.suspected_reason, c.rid FROM (SELECT *, row_number() OVER () AS rid FROM calls) c
         JOIN ids i ON c.receiver_number = i.customer_phone)
SELECT customer_id,
       count(DISTINCT CASE WHEN side = 'm' THEN rid END) AS calls_made,
       count(DISTINCT CASE WHEN side = 'r' THEN rid END) AS calls_received,
       count(DISTINCT suspected_reason) AS distinct_reasons
FROM (SELECT *, 'm' AS side FROM made UNION ALL SELECT *, 'r' FROM recv) GROUP BY customer_id"""

FRAUD_REASON_BY_SEGMENT_SQL = SILVER_CTES_SQL + """
SELECT sc.value_segment, c.suspected_reason, count(*) AS matched_calls
FROM calls c JOIN sc ON (c.caller_number = sc.customer_phone OR c.receiver_number = sc.customer_phone)
WHERE sc.customer_phone <> 'Not Available' GROUP BY ALL"""

TOP_CALLERS_SQL = """
WITH per AS (
  SELECT caller_number, count(*) AS call_count, count(DISTINCT receiver_number) AS distinct_receivers,
         list_sort(list_distinct(list(suspected_reason) FILTER (WHERE suspected_reason IS NOT NULL))) AS reasons
  FROM calls WHERE caller_number IS NOT NULL GROUP BY caller_number)
SELECT CAST(row_number() OVER (ORDER BY call_count DESC, caller_number) AS INTEGER) AS rank,
       caller_number, call_count, distinct_receivers, reasons
FROM per ORDER BY call_count DESC, caller_number LIMIT 100"""
