"""Comparison helpers: run DuckDB statements over the raw Parquet tables and
compare their rows with a Spark result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW = ("customers", "billing", "billing_increments", "ratings", "devices", "plans", "calls", "churn_events")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}e}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, folder: str, digits: int = 6, ordered: bool = False) -> str | None:
    """None when the Spark result equals the DuckDB statement's result."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in s_rows]
        b = [tuple(_norm(v, digits) for v in r) for r in d_rows]
        if a != b:
            first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            return f"order/rows differ at {first}: spark {a[first:first+2]} duckdb {b[first:first+2]} (n={len(a)} vs {len(b)})"
        return None
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return (f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; "
            f"only spark {only_s}; only duckdb {only_d}")


def plan_nodes(df) -> list:
    """The operators of the plan that ran for ``df``, after collecting it."""
    df.collect()
    nodes, open_nodes = [], [df._jdf.queryExecution().executedPlan()]
    while open_nodes:
        node = open_nodes.pop()
        nodes.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            open_nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            open_nodes.append(node.plan())
        else:
            children = node.children()
            open_nodes += [children.apply(i) for i in range(children.size())]
    return nodes


def shuffled_rows(df) -> int:
    """The rows that ``df`` writes to shuffles."""
    return sum(n.metrics().apply("shuffleRecordsWritten").value() for n in plan_nodes(df) if n.nodeName() == "Exchange")


def sorted_columns(df) -> str:
    """The columns of all rows that ``df`` sorts, as text."""
    return " ".join(n.output().mkString(" ") for n in plan_nodes(df) if n.nodeName() == "Sort")
