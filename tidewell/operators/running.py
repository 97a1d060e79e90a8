"""Running aggregates over an ordered partition, without one task per partition.

A running count, sum, maximum or last value over ``partitionBy(k).orderBy(o)``
puts a whole key in one task; one hot key (or one busy log partition) then
serializes the job. Here the order is cut into buckets (a bucket column that
never decreases along the order, such as ``offset div 65536`` or the hour of
the record time):

1. each row gets the running value within its (key, bucket) window;
2. each (key, bucket) gets its total, a small table with one row per bucket;
3. a running value over those totals gives what every bucket carries in;
4. the carry is joined back on (key, bucket) and combined with step 1.

Step 1 is sized by the bucket width, step 3 by the number of buckets of a key,
so neither grows with the size of the hottest key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("count", "sum", "max", "min", "last")


def running(df: DataFrame, partition_by: list[str], order_by: list[str], bucket: str,
            aggs: dict[str, tuple[str, Column]], inclusive: bool = True) -> DataFrame:
    """Add running aggregates to every row.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    count, sum, max, min or last (the last non-null value in order). With
    ``inclusive=False`` a row sees only the rows strictly before it.
    ``order_by`` must be a total order within a partition, and ``bucket`` must
    not decrease along it.
    """
    for kind, _ in aggs.values():
        if kind not in KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    keys = list(partition_by) + [bucket]
    ordering = F.struct(*[F.col(c) for c in order_by])
    frame_end = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order_by])
            .rowsBetween(Window.unboundedPreceding, frame_end))

    w_bucket = Window.partitionBy(*keys)
    within_cols = []
    total_cols = []
    for name, (kind, col) in aggs.items():
        if kind == "count":
            within_cols.append(F.count(col).over(w_in).alias(f"__w_{name}"))
            total_cols.append(F.count(col).over(w_bucket).alias(f"__t_{name}"))
        elif kind == "sum":
            within_cols.append(F.sum(col).over(w_in).alias(f"__w_{name}"))
            total_cols.append(F.sum(col).over(w_bucket).alias(f"__t_{name}"))
        elif kind == "max":
            within_cols.append(F.max(col).over(w_in).alias(f"__w_{name}"))
            total_cols.append(F.max(col).over(w_bucket).alias(f"__t_{name}"))
        elif kind == "min":
            within_cols.append(F.min(col).over(w_in).alias(f"__w_{name}"))
            total_cols.append(F.min(col).over(w_bucket).alias(f"__t_{name}"))
        else:
            within_cols.append(F.last(col, ignorenulls=True).over(w_in).alias(f"__w_{name}"))
            total_cols.append(F.max_by(col, F.when(col.isNotNull(), ordering)).over(w_bucket)
                              .alias(f"__t_{name}"))

    # One shuffle by (key, bucket) feeds both the running values and the
    # bucket totals, so the input is computed once.
    within = df.select("*", *within_cols, *total_cols)

    # The rows are already clustered by (key, bucket): one row per bucket
    # needs no further shuffle.
    totals = within.groupBy(*keys).agg(*[F.max(f"__t_{name}").alias(f"__t_{name}") for name in aggs])
    w_carry = (Window.partitionBy(*partition_by).orderBy(F.col(bucket))
               .rowsBetween(Window.unboundedPreceding, -1))
    carry_cols = []
    for name, (kind, _) in aggs.items():
        t = F.col(f"__t_{name}")
        if kind in ("count", "sum"):
            carry_cols.append(F.sum(t).over(w_carry).alias(f"__c_{name}"))
        elif kind == "max":
            carry_cols.append(F.max(t).over(w_carry).alias(f"__c_{name}"))
        elif kind == "min":
            carry_cols.append(F.min(t).over(w_carry).alias(f"__c_{name}"))
        else:
            carry_cols.append(F.last(t, ignorenulls=True).over(w_carry).alias(f"__c_{name}"))
    carry = totals.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *carry_cols)

    cond = reduce(lambda a, b: a & b,
                  [within[k].eqNullSafe(carry[f"__k_{k}"]) for k in keys])
    joined = within.join(carry, cond, "left")

    outs = []
    for name, (kind, _) in aggs.items():
        w, c = F.col(f"__w_{name}"), F.col(f"__c_{name}")
        if kind == "count":
            outs.append((F.coalesce(c, F.lit(0)) + w).cast("long").alias(name))
        elif kind == "sum":
            outs.append(F.when(w.isNull() & c.isNull(), F.lit(None))
                        .otherwise(F.coalesce(w, F.lit(0)) + F.coalesce(c, F.lit(0))).alias(name))
        elif kind == "max":
            outs.append(F.greatest(w, c).alias(name))
        elif kind == "min":
            outs.append(F.least(w, c).alias(name))
        else:
            outs.append(F.coalesce(w, c).alias(name))
    return joined.select(*[within[c] for c in df.columns], *outs)
