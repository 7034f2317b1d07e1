"""Global ranks without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
``with_global_rank`` instead sorts with a range-partitioned shuffle, numbers the
rows inside each sorted partition, and adds the number of rows held by earlier
partitions. The only data that crosses partitions is one count per partition,
a table bounded by the partition count, which is broadcast.

The sorted, numbered rows are materialised once with a reliable checkpoint
(in ``spark.checkpoint.dir``) before they are counted: the counts and the rows
must see the very same partitions, which two separate evaluations of the sort
do not guarantee once adaptive execution merges small partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litterlens.session import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                     as_type: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position in ``order``, which must be a total order
    (end it with a unique key) so reruns and task retries give the same ranks.
    Ranks that feed ids are ``long``."""
    tagged = (checkpointed(df.sort(*order).withColumn("_rk_mid", F.monotonically_increasing_id()))
              .withColumn("_rk_part", F.shiftright(F.col("_rk_mid"), _ROW_BITS))
              .withColumn("_rk_pos", F.col("_rk_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    per_part = tagged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_rk_part", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_off"))
    ranked = tagged.join(F.broadcast(offsets), "_rk_part")
    return (ranked.withColumn(name, (F.col("_rk_off") + F.col("_rk_pos") + 1).cast(as_type))
            .drop("_rk_mid", "_rk_part", "_rk_pos", "_rk_off"))


def top_k_ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based rank. ``k`` is a report
    size, so the rows after the limit are few; Spark plans the limit as a
    per-partition top-k followed by one small merge."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
