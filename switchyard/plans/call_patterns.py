"""Calling behaviour over time: sessions, simultaneous calls and sudden spikes.

One number can place a large share of all calls.  Its calls are therefore
worked on in pieces of one day each; what crosses the edge of a piece is
settled on the sessions found inside the pieces, of which a number has at most
a few dozen a day however often it calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions import parse_utc_timestamp
from switchyard.plans.fraud import CALL_COLUMNS, FRAUD_CALLS_HOURLY_BY_LOCATION_SQL, _TS

SESSION_GAP = 30 * 60


def caller_sessions(calls: DataFrame, gap: int = SESSION_GAP, piece: int = 86400) -> DataFrame:
    """Each number's calls grouped into sessions: a call more than ``gap`` seconds
    after the number's previous one starts a new session.

    Redelivered copies of a call count once; calls without a readable start
    time or without a caller are left out.  Returns ``(caller_number,
    session_start, last_start, calls, distinct_receivers, locations)``.
    """
    second = F.unix_seconds(parse_utc_timestamp("start_time"))
    # Dealt once by number and piece: copies of a call meet there too, so neither they nor the windows need another shuffle.
    # The join below asks for known pieces; as that is settled here, both of its sides read the same shuffle.
    rows = (calls.select(*CALL_COLUMNS, second.alias("_at"), F.floor(second / piece).alias("_piece"))
            .filter(F.col("_at").isNotNull() & F.col("_piece").isNotNull() & F.col("caller_number").isNotNull())
            .repartition("caller_number", "_piece").distinct()
            .select("caller_number", "receiver_number", "location", "_at", "_piece"))
    in_piece = Window.partitionBy("caller_number", "_piece").orderBy("_at")
    starts = F.coalesce(F.col("_at") - F.lag("_at").over(in_piece) > gap, F.lit(True))
    numbered = (rows.withColumn("_starts", starts.cast("int"))
                .withColumn("_part", F.sum("_starts").over(in_piece.rangeBetween(Window.unboundedPreceding, Window.currentRow))))

    parts = numbered.groupBy("caller_number", "_piece", "_part").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    in_order = Window.partitionBy("caller_number").orderBy("_first")
    new = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) > gap, F.lit(True))
    # The start of the latest part that opened a session.
    session = F.last("_opened", ignorenulls=True).over(in_order)
    parts = (parts.withColumn("_opened", F.when(new, F.col("_first"))).withColumn("_session", session)
             .select("caller_number", "_piece", "_part", "_session"))
    return (numbered.join(parts, ["caller_number", "_piece", "_part"]).groupBy("caller_number", "_session")
            .agg(F.max("_at").alias("_last"), F.count(F.lit(1)).alias("calls"),
                 F.count_distinct("receiver_number").alias("distinct_receivers"), F.count_distinct("location").alias("locations"))
            .select("caller_number", F.timestamp_seconds("_session").alias("session_start"), F.timestamp_seconds("_last").alias("last_start"),
                    "calls", "distinct_receivers", "locations"))


# DuckDB statement over the raw tables.
CALLER_SESSIONS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM calls),
t AS (SELECT *, {_TS.format(c='start_time')} AS ts FROM c WHERE caller_number IS NOT NULL),
s AS (SELECT *, coalesce(epoch(ts) - epoch(lag(ts) OVER w) > {SESSION_GAP}, true) AS new FROM t WHERE ts IS NOT NULL
      WINDOW w AS (PARTITION BY caller_number ORDER BY ts)),
n AS (SELECT *, sum(new::int) OVER (PARTITION BY caller_number ORDER BY ts RANGE UNBOUNDED PRECEDING) AS no FROM s)
SELECT caller_number, min(ts) AS session_start, max(ts) AS last_start, count(*) AS calls,
       count(DISTINCT receiver_number) AS distinct_receivers, count(DISTINCT location) AS locations
FROM n GROUP BY caller_number, no"""


# A number with more calls than this is worked on in pieces; all calls of any other number fit one task.
BUSY = 100_000


def simultaneous_calls(calls: DataFrame, piece: int = 86400, busy: int = BUSY) -> DataFrame:
    """Numbers that ever had several calls in progress at once, a sign of a cloned SIM or a SIM box.

    Returns ``(caller_number, peak_calls, peak_start, overlapping_calls,
    calls_elsewhere)``: the most calls at one moment and the first such moment, the
    calls that overlap another call of the number, and those that overlap one from
    a different location.  A call that starts as another ends does not overlap it.

    The calls of a number are shuffled once and stay together.  Only numbers with more
    than ``busy`` calls are cut into pieces of ``piece`` seconds, which takes further shuffles.
    """
    second = lambda c: F.unix_seconds(parse_utc_timestamp(c))
    # A time is read from one spelling only, so calls that differ as text still differ.
    timed = (calls.select("caller_number", "receiver_number", "suspected_reason", "location",
                          second("start_time").alias("_from"), second("end_time").alias("_to"))
             .filter("caller_number IS NOT NULL AND _to > _from"))
    # One row for each ``busy`` calls at most.
    many = F.broadcast(calls.groupBy("caller_number").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > busy).select("caller_number"))
    return (_overlaps(timed.join(many, "caller_number", "left_anti").repartition("caller_number"))
            .unionByName(_overlaps(timed.join(many, "caller_number", "left_semi"), piece)))


def _overlaps(calls: DataFrame, piece: int | None = None) -> DataFrame:
    """``simultaneous_calls`` for calls with their times in seconds, ``_from`` and ``_to``.

    No call is compared with another.  Those that overlap a given call are all
    that started before its end less those over by its start, so running counts
    of starts and ends suffice: over the number's calls, over those with a known
    location, and over those of one location.
    """
    spans = (calls.distinct().groupBy("caller_number", "_from", "_to", F.lower(F.trim("location")).alias("_place"))
             .agg(F.count(F.lit(1)).alias("_n")))
    none = F.lit(0).cast("long")
    edge = lambda at, started, ended: F.struct(F.col(at).alias("_at"), started.alias("_started"), ended.alias("_ended"))
    edges = (spans.withColumn("_e", F.explode(F.array(edge("_from", F.col("_n"), none), edge("_to", none, F.col("_n")))))
             .select("caller_number", "_from", "_to", "_place", "_n", "_e.*"))
    number, place = ["caller_number"], ["caller_number", "_place"]
    located = lambda c: F.when(F.col("_place").isNotNull(), F.col(c)).otherwise(0)
    # What is counted, and among which calls.
    kinds = {"all": (number, F.col), "located": (number, located), "same": (place, F.col)}

    pieces = []
    if piece:
        pieces = ["_piece"]
        edges = edges.withColumn("_piece", F.floor(F.col("_at") / piece))
        sums = edges.groupBy(*place, "_piece").agg(F.sum("_started").alias("_started"), F.sum("_ended").alias("_ended"))
        earlier = lambda keys: Window.partitionBy(*keys).orderBy("_piece").rangeBetween(Window.unboundedPreceding, -1)
        carried = sums.select(
            F.col("caller_number").alias("_number"), F.col("_piece").alias("_in"), F.col("_place").alias("_at_place"),
            *[F.coalesce(F.sum(of(c)).over(earlier(keys)), none).alias(f"{c}_earlier_{kind}")
              for kind, (keys, of) in kinds.items() for c in ("_started", "_ended")])
        edges = edges.join(carried, (F.col("caller_number") == F.col("_number")) & (F.col("_piece") == F.col("_in"))
                           & F.col("_place").eqNullSafe(F.col("_at_place")))

    def running(c: str, kind: str, last: int) -> Column:
        """The sum of ``c`` up to this moment (``last`` 0) or before it (-1)."""
        keys, of = kinds[kind]
        so_far = Window.partitionBy(*keys, *pieces).orderBy("_at").rangeBetween(Window.unboundedPreceding, last)
        total = F.coalesce(F.sum(of(c)).over(so_far), none)
        return total + F.col(f"{c}_earlier_{kind}") if piece else total

    counted = edges.select(
        "caller_number", "_from", "_to", "_place", "_n", "_at", "_started", running("_started", "all", 0).alias("_started_by"),
        *[running("_ended", kind, 0).alias(f"_ended_by_{kind}") for kind in kinds],
        *[running("_started", kind, -1).alias(f"_started_before_{kind}") for kind in kinds])
    starts = F.col("_started") > 0
    moment = F.struct((F.col("_started_by") - F.col("_ended_by_all")).alias("calls"), (-F.col("_at")).alias("at"))
    met = counted.groupBy("caller_number", "_from", "_to", "_place").agg(
        F.max("_n").alias("_n"), F.max(F.when(starts, moment)).alias("_peak"),
        *[F.sum(F.when(starts, -F.col(f"_ended_by_{kind}")).otherwise(F.col(f"_started_before_{kind}"))).alias(f"_{kind}") for kind in kinds])
    elsewhere = F.col("_place").isNotNull() & (F.col("_located") > F.col("_same"))
    return (met.groupBy("caller_number")
            .agg(F.max("_peak").alias("_peak"), F.sum(F.when(F.col("_all") > 1, F.col("_n")).otherwise(0)).alias("overlapping_calls"),
                 F.sum(F.when(elsewhere, F.col("_n")).otherwise(0)).alias("calls_elsewhere"))
            .filter("_peak.calls > 1")
            .select("caller_number", F.col("_peak.calls").alias("peak_calls"), F.timestamp_seconds(-F.col("_peak.at")).alias("peak_start"),
                    "overlapping_calls", "calls_elsewhere"))


WEEK = 168  # hours
LEAST_CALLS = 10


def fraud_spike_alerts(hourly: DataFrame) -> DataFrame:
    """Hours in which a location had far more calls than in the week before.

    ``hourly`` is the result of ``fraud.fraud_calls_hourly_by_location``.  An
    hour of at least ten calls is reported if it exceeds the mean of the 168
    hours before it by more than three standard deviations; hours without calls
    count as 0, and a location's first week gives no alerts.  The comparison is
    made in whole numbers, so a tie is never an alert.
    """
    whole = lambda c: c.cast("decimal(18,0)")
    hours = (hourly.filter("location IS NOT NULL").withColumn("_hour", F.floor(F.unix_seconds("window_start") / 3600))
             .withColumn("_calls", whole(F.col("calls"))))
    at_location = Window.partitionBy("location").orderBy("_hour")
    week = at_location.rangeBetween(-WEEK, -1)
    known = (hours.withColumn("_first", F.first("_hour").over(at_location.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_sum", whole(F.coalesce(F.sum("_calls").over(week), F.lit(0))))
             .withColumn("_squares", F.coalesce(F.sum(F.col("_calls") * F.col("_calls")).over(week), F.lit(0)))
             .withColumn("_excess", whole(F.col("_calls") * WEEK - F.col("_sum")))
             .withColumn("_spread", F.col("_squares") * WEEK - F.col("_sum") * F.col("_sum")))
    spike = (F.col("_excess") > 0) & (F.col("_excess") * F.col("_excess") > F.col("_spread") * 9)
    return (known.filter((F.col("calls") >= LEAST_CALLS) & (F.col("_hour") - F.col("_first") >= WEEK) & spike)
            .select("location", "window_start", "calls", (F.col("_sum").cast("double") / WEEK).alias("expected"),
                    (F.sqrt(F.col("_spread").cast("double")) / WEEK).alias("deviation")))


# DuckDB statements over the raw tables; they compare every call and every hour with each other.
SIMULTANEOUS_CALLS_SQL = f"""
WITH c AS MATERIALIZED (SELECT row_number() OVER () AS id, caller_number, {_TS.format(c='start_time')} AS s, {_TS.format(c='end_time')} AS e,
                               lower(trim(location)) AS place FROM (SELECT DISTINCT * FROM calls) WHERE caller_number IS NOT NULL),
v AS (SELECT * FROM c WHERE e > s),
o AS (SELECT a.id, a.caller_number, coalesce(bool_or(a.place <> b.place), false) AS elsewhere
      FROM v a JOIN v b ON a.caller_number = b.caller_number AND a.id <> b.id AND a.s < b.e AND b.s < a.e GROUP BY ALL),
n AS (SELECT caller_number, count(*) AS overlapping_calls, count(*) FILTER (elsewhere) AS calls_elsewhere FROM o GROUP BY ALL),
m AS (SELECT a.caller_number, a.s, count(DISTINCT b.id) AS live FROM v a JOIN v b ON a.caller_number = b.caller_number AND b.s <= a.s AND a.s < b.e GROUP BY ALL),
p AS (SELECT DISTINCT ON (caller_number) * FROM m ORDER BY caller_number, live DESC, s)
SELECT caller_number, live AS peak_calls, s AS peak_start, overlapping_calls, calls_elsewhere FROM p JOIN n USING (caller_number)"""

FRAUD_SPIKE_ALERTS_SQL = f"""
WITH h AS ({FRAUD_CALLS_HOURLY_BY_LOCATION_SQL}),
w AS (SELECT a.location, a.window_start, a.calls, coalesce(sum(b.calls), 0)::HUGEINT AS s, coalesce(sum(b.calls * b.calls), 0)::HUGEINT AS q
      FROM h a LEFT JOIN h b ON a.location = b.location AND b.window_start < a.window_start AND b.window_start >= a.window_start - INTERVAL {WEEK} HOUR
      WHERE a.window_start >= (SELECT min(window_start) FROM h f WHERE f.location = a.location) + INTERVAL {WEEK} HOUR GROUP BY ALL)
SELECT location, window_start, calls, s / {WEEK} AS expected, sqrt({WEEK} * q - s * s) / {WEEK} AS deviation
FROM w WHERE calls >= {LEAST_CALLS} AND {WEEK} * calls > s AND ({WEEK} * calls - s) * ({WEEK} * calls - s) > 9 * ({WEEK} * q - s * s)"""
