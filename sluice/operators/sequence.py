"""Ordered scans within groups that stay balanced when one group is huge.

Consecutive-event questions (version numbers, the previous status, the largest
value seen so far in a partition) are window functions over a group.  A plain
window puts a whole group into one task, so a hot facility or a busy broker
partition would land on a single executor.  ``ordered_scan`` instead
range-partitions rows on (group, order): a large group is cut into contiguous
chunks across many tasks.  Each chunk is scanned locally; a small table of
per-chunk summaries (one row per chunk and group) carries counts, boundary
values and running maxima across chunk borders, and is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import work_dir


def ordered_scan(df: DataFrame, group: list[str], order: list[str], lag: list[str] = (),
                 lead: list[str] = (), running_max: str | None = None, running_sum: str | None = None,
                 latest: list[str] = (), chunks: int | None = None) -> DataFrame:
    """Add ``seq`` (1-based position in the group by ``order``), ``prev_<c>``
    for ``c`` in ``lag``, ``next_<c>`` for ``c`` in ``lead``, ``latest_<c>``
    (the last earlier value that isn't null) for ``c`` in ``latest`` and, with
    ``running_max`` or ``running_sum``, ``prior_max`` or ``prior_sum`` (the
    greatest value, or the sum, over earlier rows).

    Group keys must be non-null and the order keys must be unique within a
    group.  The range-partitioned rows are checkpointed to the shared
    checkpoint folder so that chunk numbers stay fixed if a task is retried.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = chunks or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                      spark.sparkContext.defaultParallelism)
    keys = [F.col(c) for c in (*group, *order)]
    ranged = (df.repartitionByRange(n, *keys)
              .withColumn("_chunk", F.spark_partition_id())
              .checkpoint(eager=True))
    order_key = F.struct(*[F.col(c) for c in order])
    in_chunk = Window.partitionBy("_chunk", *group)
    w = in_chunk.orderBy(*[F.col(c) for c in order])
    local_cols = [F.row_number().over(w).alias("_lseq"), F.count(F.lit(1)).over(in_chunk).alias("_lcnt")]
    local_cols += [F.lag(c).over(w).alias(f"_lprev_{c}") for c in lag]
    local_cols += [F.lead(c).over(w).alias(f"_lnext_{c}") for c in lead]
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols += [F.last(c, ignorenulls=True).over(earlier).alias(f"_llatest_{c}") for c in latest]
    if running_max:
        local_cols.append(F.max(running_max).over(earlier).alias("_lmax"))
    if running_sum:
        local_cols.append(F.coalesce(F.sum(running_sum).over(earlier), F.lit(0)).alias("_lsum"))
    local = ranged.select("*", *local_cols)

    aggs = [F.count(F.lit(1)).alias("_cnt")]
    aggs += [F.max_by(F.col(c), order_key).alias(f"_last_{c}") for c in lag]
    aggs += [F.min_by(F.col(c), order_key).alias(f"_first_{c}") for c in lead]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"_filled_{c}") for c in latest]
    if running_max:
        aggs.append(F.max(running_max).alias("_cmax"))
    if running_sum:
        aggs.append(F.sum(running_sum).alias("_csum"))
    summary = ranged.groupBy("_chunk", *group).agg(*aggs)
    across = Window.partitionBy(*group).orderBy("_chunk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    scols = [F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_base")]
    scols += [F.lag(f"_last_{c}").over(across).alias(f"_cprev_{c}") for c in lag]
    scols += [F.lead(f"_first_{c}").over(across).alias(f"_cnext_{c}") for c in lead]
    scols += [F.last(f"_filled_{c}", ignorenulls=True).over(before).alias(f"_clatest_{c}") for c in latest]
    if running_max:
        scols.append(F.max("_cmax").over(before).alias("_cprior"))
    if running_sum:
        scols.append(F.coalesce(F.sum("_csum").over(before), F.lit(0)).alias("_cbase"))
    summary = summary.select("_chunk", *group, *scols)

    j = local.join(summary, ["_chunk", *group])
    out: list[Column] = [F.col(f"`{c}`") for c in df.columns]
    out.append((F.col("_base") + F.col("_lseq")).alias("seq"))
    out += [F.when(F.col("_lseq") == 1, F.col(f"_cprev_{c}")).otherwise(F.col(f"_lprev_{c}")).alias(f"prev_{c}")
            for c in lag]
    out += [F.when(F.col("_lseq") == F.col("_lcnt"), F.col(f"_cnext_{c}")).otherwise(F.col(f"_lnext_{c}"))
            .alias(f"next_{c}") for c in lead]
    out += [F.coalesce(f"_llatest_{c}", f"_clatest_{c}").alias(f"latest_{c}") for c in latest]
    if running_max:
        out.append(F.greatest(F.col("_lmax"), F.col("_cprior")).alias("prior_max"))
    if running_sum:
        out.append((F.col("_lsum") + F.col("_cbase")).alias("prior_sum"))
    return j.select(*out)
