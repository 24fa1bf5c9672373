"""Running aggregates over a file's lines in line order, split in two levels.

A window partitioned by file puts a whole machine log in one task, and one
faulty machine may write a large share of all lines. Here a file's lines are
cut into chunks of consecutive line numbers:

1. each chunk is summarised (sum, max, last non-null value, last row);
2. a window over the chunk summaries of a file (one row per chunk) gives each
   chunk what came before it;
3. a window partitioned by (file, chunk) finishes the scan inside the chunk,
   and the two are combined.

No task holds more than one chunk of a file, and the chunk table is a
``chunk_size``-th of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 65_536


@dataclass(frozen=True)
class Running:
    """One running value: ``kind`` is 'sum', 'max', 'last' (last non-null
    value) or 'prev' (the previous row's value, NULL on the first row)."""

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def scan_lines(
    df: DataFrame,
    key: Sequence[str],
    specs: Sequence[Running],
    order: str = "line_no",
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``df`` with one column per spec, running over ``key`` in ``order``.

    ``order`` must be an integer column, unique within ``key``.
    """
    key = list(key)
    values = {f"_v_{s.name}": s.value for s in specs}
    base = df.select("*", F.floor(F.col(order) / chunk_size).alias("_chunk"), *[v.alias(n) for n, v in values.items()])

    summary_aggs = []
    for s in specs:
        v = F.col(f"_v_{s.name}")
        if s.kind == "sum":
            summary_aggs.append(F.sum(v).alias(f"_s_{s.name}"))
        elif s.kind == "max":
            summary_aggs.append(F.max(v).alias(f"_s_{s.name}"))
        elif s.kind == "last":
            summary_aggs.append(F.max_by(v, F.when(v.isNotNull(), F.col(order))).alias(f"_s_{s.name}"))
        elif s.kind == "prev":
            summary_aggs.append(F.max_by(v, F.col(order)).alias(f"_s_{s.name}"))
        else:
            raise ValueError(f"unknown running kind {s.kind!r}")
    summary = base.groupBy(*key, "_chunk").agg(*summary_aggs)

    before = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for s in specs:
        c = F.col(f"_s_{s.name}")
        if s.kind == "sum":
            carry = F.coalesce(F.sum(c).over(before), F.lit(0))
        elif s.kind == "max":
            carry = F.max(c).over(before)
        elif s.kind == "last":
            carry = F.last(c, ignorenulls=True).over(before)
        else:
            carry = F.lag(c).over(Window.partitionBy(*key).orderBy("_chunk"))
        carry_cols.append(carry.alias(f"_c_{s.name}"))
    carries = summary.select(*key, "_chunk", *carry_cols)

    in_chunk = Window.partitionBy(*key, "_chunk").orderBy(order)
    within_cols = []
    for s in specs:
        v = F.col(f"_v_{s.name}")
        frame = in_chunk.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        if s.kind == "sum":
            w = F.sum(v).over(frame)
        elif s.kind == "max":
            w = F.max(v).over(frame)
        elif s.kind == "last":
            w = F.last(v, ignorenulls=True).over(frame)
        else:
            w = F.struct(F.lag(v).over(in_chunk).alias("v"), (F.row_number().over(in_chunk) == 1).alias("first"))
        within_cols.append(w.alias(f"_w_{s.name}"))
    within = base.select("*", *within_cols)

    joined = within.join(carries, [*key, "_chunk"])
    out = []
    for s in specs:
        w, c = F.col(f"_w_{s.name}"), F.col(f"_c_{s.name}")
        if s.kind == "sum":
            r = c + F.coalesce(w, F.lit(0))
        elif s.kind == "max":
            r = F.greatest(c, w)
        elif s.kind == "last":
            r = F.coalesce(w, c)
        else:
            r = F.when(w["first"], c).otherwise(w["v"])
        out.append(r.alias(s.name))
    return joined.select(*df.columns, *out)
