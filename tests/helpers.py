"""Small helpers for building log tables and comparing results."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
ENVELOPE = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary()),
])


def ms(v: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(v / 1000, tz=UTC)


def write_log(folder: str, name: str, rows: list[tuple]) -> None:
    """Write (topic, partition, offset, epoch_ms, key, value) rows as a log table."""
    os.makedirs(folder, exist_ok=True)
    data = [dict(topic=t, partition=p, offset=o, timestamp=ms(ts), key=k, value=v)
            for t, p, o, ts, k, v in rows]
    pq.write_table(pa.Table.from_pylist(data, schema=ENVELOPE), f"{folder}/{name}.parquet")


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    rel = con.sql(sql).select(*[f'"{c}"' for c in columns])
    return sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
