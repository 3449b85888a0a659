"""Key ranges for pre-split tables: boundaries, range ids and range counts.

A table pre-split at sorted boundary keys b1 < b2 < ... stores key k in
range ``#{b : b <= k}`` (compared by code point).  Counting keys per range
shows write skew; the salted relation keys start with three hex digits, so
hexadecimal boundaries spread them evenly while decimal ones do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed split keys the relation table was created with.
FIXED_SPLIT_KEYS = ["10|", "30|", "50|", "70|", "90|"]

_DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"


def _to_radix(n: int, radix: int, width: int) -> str:
    out = ""
    while n:
        n, d = divmod(n, radix)
        out = _DIGITS[d] + out
    return (out or "0").rjust(width, "0")


def split_keys(regions: int = 8, radix: int = 16, start: str = "000", end: str = "fff") -> list[str]:
    """Boundaries splitting [start, end] into ``regions`` ranges.

    step = (end + 1 - start) div regions with both ends read in ``radix``;
    the boundaries are the multiples of step inside [start, end] except the
    first, in lowercase digits padded to the width of ``end`` (8 regions over
    000..fff give 200, 400, ..., e00).
    """
    lo, hi = int(start, radix), int(end, radix)
    if regions <= 0 or regions > hi - lo + 1:
        raise ValueError(f"{regions} regions do not fit {hi - lo + 1} values")
    step = (hi + 1 - lo) // regions
    first = -(-lo // step) * step
    multiples = range(first, hi + 1, step)
    return [_to_radix(m, radix, len(end)) for m in multiples if m != first]


def range_id(key: Column, boundaries: list[str]) -> Column:
    """Number of boundaries at or below ``key`` (binary string order is
    code point order)."""
    bounds = F.array(*[F.lit(b) for b in sorted(boundaries)])
    return F.size(F.filter(bounds, lambda b: b <= key)).cast("int")


def range_table(spark: SparkSession, boundaries: list[str]) -> DataFrame:
    """One row per range: range_id, lower and upper boundary (null at ends)."""
    b = sorted(boundaries)
    rows = [(i, b[i - 1] if i > 0 else None, b[i] if i < len(b) else None)
            for i in range(len(b) + 1)]
    schema = T.StructType([T.StructField("range_id", T.IntegerType(), False),
                           T.StructField("lower", T.StringType()),
                           T.StructField("upper", T.StringType())])
    return spark.createDataFrame(rows, schema)


def range_counts(keys: DataFrame, boundaries: list[str], key: str = "row_key") -> DataFrame:
    """Keys per range, empty ranges included.  The per-range counts are
    aggregated map-side; the range table has one row per boundary."""
    spark = keys.sparkSession
    counts = (keys.select(range_id(F.col(key), boundaries).alias("range_id"))
              .groupBy("range_id").agg(F.count(F.lit(1)).alias("key_cnt")))
    ranges = range_table(spark, boundaries)
    return (ranges.join(F.broadcast(counts), "range_id", "left")
            .select("range_id", "lower", "upper",
                    F.coalesce(F.col("key_cnt"), F.lit(0)).cast("bigint").alias("key_cnt")))
