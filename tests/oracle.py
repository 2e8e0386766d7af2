"""Run a report's reference SQL on DuckDB and compare rows with the Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from campuslens.plans.reference_sql import reference_sql
from campuslens.reports import DEFAULT_AS_OF, DEFAULT_EARLIER, DEFAULT_MOMENTS, DEFAULT_SINCE
from campuslens.sources.schemas import SOURCE_SCHEMAS

DEFAULT_PARAMS = {
    "as_of": DEFAULT_AS_OF,
    "since": DEFAULT_SINCE,
    "earlier": DEFAULT_EARLIER,
    "moment1": DEFAULT_MOMENTS[0],
    "moment2": DEFAULT_MOMENTS[1],
    "moment3": DEFAULT_MOMENTS[2],
}


def data_dir(scale: str) -> str:
    """Folder of the test tables at ``scale`` (e.g. "sf0.01"), from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df, folder: str, name: str, **params):
    """Return (ok, message) comparing Spark DataFrame ``df`` with the reference SQL."""
    p = dict(DEFAULT_PARAMS)
    p.update(params)
    cols, expected = duckdb_rows(folder, reference_sql(name, **p))
    got_rows = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return False, f"columns differ: spark={df.columns} sql={cols}"
    a, b = normalise(got_rows), normalise(expected)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    missing = list((b - a).items())[:3]
    extra = list((a - b).items())[:3]
    return False, (f"spark={sum(a.values())} sql={sum(b.values())} rows; "
                   f"missing from spark: {missing}; extra in spark: {extra}")
