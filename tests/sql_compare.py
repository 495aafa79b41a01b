"""Compare a Spark result with the result of SQL run by DuckDB on the same tables."""

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{tables_dir}/*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, float):
        return ("num", round(value, 9))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, datetime.date):
        return ("date", value.isoformat())
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def differences(df, con, sql, limit=5):
    """Empty list when ``df`` and ``sql`` give the same columns and the same rows as multisets."""
    columns, expected = duck_rows(con, sql)
    problems = []
    if list(df.columns) != list(columns):
        problems.append(f"columns {df.columns} != {columns}")
    got = spark_rows(df)
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    extra = Counter(got) - Counter(expected)
    missing = Counter(expected) - Counter(got)
    for row in list(extra)[:limit]:
        problems.append(f"unexpected {row}")
    for row in list(missing)[:limit]:
        problems.append(f"missing {row}")
    return problems


def readings(df, table: str) -> int:
    """How often the plan of ``df`` reads the stored table whose path has ``table`` in it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    stored = [leaves.apply(i) for i in range(leaves.size()) if leaves.apply(i).nodeName().startswith("LogicalRelation")]
    return sum(table in leaf.relation().location().rootPaths().mkString() for leaf in stored)
