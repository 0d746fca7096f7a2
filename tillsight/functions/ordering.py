"""Global order statistics without a single-task window.

An unpartitioned window or an exact ``percentile`` puts every row, or every
distinct value, into one task. These helpers instead range-partition the rows
on a total order, take prefix sums inside each partition, and add per-partition
offsets. Offsets come from one row per partition, so the collected part is
bounded by the partition count, never by the data.

The order must be total (end it with a unique column) so that hot tied values
spread over several partitions and every row gets one well-defined position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.session import cut_lineage


def _num_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Inputs up to this many rows are ordered in a single task; larger ones are
# range-partitioned. The row count is checked before choosing.
SINGLE_TASK_ROWS = 200_000


def running_totals(df: DataFrame, order: Sequence, sums: dict[str, Column | str],
                   partitions: int | None = None, single_task_rows: int | None = None) -> DataFrame:
    """Add inclusive prefix sums of ``sums`` (name -> numeric column) in ``order``.

    Rows keep all their columns; each name in ``sums`` becomes a new column
    holding the running total up to and including the row.
    """
    order_cols = [_as_col(c) for c in order]
    weights = {name: _as_col(expr) for name, expr in sums.items()}
    base = df.withColumns({f"__w_{n}": w for n, w in weights.items()})
    if single_task_rows is None:
        single_task_rows = SINGLE_TASK_ROWS
    if partitions is None and single_task_rows > 0:
        # Kept for both the size check and the pass that follows; lost blocks
        # are recomputed from lineage, which yields the same rows.
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
        if base.limit(single_task_rows + 1).count() <= single_task_rows:
            return _single_task_totals(base, order_cols, list(weights))
    n_parts = partitions or _num_partitions(df)
    ordered = (base.repartitionByRange(n_parts, *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("__pid", F.spark_partition_id()))

    names = list(weights)
    out_schema = T.StructType(
        ordered.schema.fields
        + [T.StructField(f"__local_{n}", T.DoubleType(), True) for n in names])

    def local_prefix(batches):
        carry = {n: 0.0 for n in names}
        current_pid = None
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["__pid"].iloc[0])
            if pid != current_pid:
                carry = {n: 0.0 for n in names}
                current_pid = pid
            for n in names:
                cs = pd.to_numeric(pdf[f"__w_{n}"], errors="coerce").fillna(0.0).astype("float64").cumsum() + carry[n]
                pdf[f"__local_{n}"] = cs
                carry[n] = float(cs.iloc[-1])
            yield pdf

    local = cut_lineage(ordered.mapInPandas(local_prefix, out_schema))
    totals = local.groupBy("__pid").agg(*[F.sum(f"__w_{n}").cast("double").alias(f"__t_{n}") for n in names])
    rows = sorted(totals.collect(), key=lambda r: r["__pid"])
    acc = {n: 0.0 for n in names}
    offsets = []
    for r in rows:
        offsets.append((int(r["__pid"]), *[acc[n] for n in names]))
        for n in names:
            acc[n] += float(r[f"__t_{n}"] or 0.0)
    off_schema = T.StructType([T.StructField("__pid", T.IntegerType(), False)]
                              + [T.StructField(f"__o_{n}", T.DoubleType(), False) for n in names])
    off_df = df.sparkSession.createDataFrame(offsets, off_schema)
    joined = local.join(F.broadcast(off_df), "__pid", "left")
    result = joined.withColumns({n: F.col(f"__local_{n}") + F.coalesce(F.col(f"__o_{n}"), F.lit(0.0))
                                 for n in names})
    drop = ["__pid"] + [f"__w_{n}" for n in names] + [f"__local_{n}" for n in names] + [f"__o_{n}" for n in names]
    return result.drop(*drop)


def _single_task_totals(base: DataFrame, order_cols: list[Column], names: list[str]) -> DataFrame:
    """Prefix sums of a small, size-checked input: one ordered running window in the JVM."""
    # The input was checked to hold at most SINGLE_TASK_ROWS rows, so one task suffices.
    w = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = base.withColumns({n: F.sum(F.coalesce(F.col(f"__w_{n}").cast("double"), F.lit(0.0))).over(w)
                            for n in names})
    return out.drop(*[f"__w_{n}" for n in names])


def with_row_number(df: DataFrame, order: Sequence, name: str = "row_number") -> DataFrame:
    """1-based position of each row in a total order, as bigint."""
    ranked = running_totals(df, order, {name: F.lit(1.0)})
    return ranked.withColumn(name, F.col(name).cast("bigint"))


def ntile_from_row_number(rn: Column, n: Column, buckets: int) -> Column:
    """NTILE bucket (1..buckets) of a 1-based row number among ``n`` rows.

    Buckets are consecutive, their sizes differ by at most one, larger first.
    """
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((rn - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def value_counts_with_cumulative(df: DataFrame, value: str, weights: dict[str, Column] | None = None,
                                 descending: bool = False) -> DataFrame:
    """Distinct values of ``value`` with counts and cumulative counts in order.

    Output columns: value, cnt, cum_cnt (inclusive), plus for each weight name
    its per-value sum and ``cum_<name>``. Aggregation happens before the sort,
    so a hot value is one row, not one task.
    """
    weights = weights or {}
    aggs = [F.count(F.lit(1)).alias("cnt")] + [F.sum(w).cast("double").alias(n) for n, w in weights.items()]
    per_value = df.filter(F.col(value).isNotNull()).groupBy(value).agg(*aggs)
    order = [F.col(value).desc() if descending else F.col(value).asc()]
    sums = {"cum_cnt": F.col("cnt").cast("double")}
    sums.update({f"cum_{n}": F.col(n) for n in weights})
    out = running_totals(per_value, order, sums)
    return out.withColumn("cum_cnt", F.col("cum_cnt").cast("bigint"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    Matches the usual definition: position h = (n - 1) * p on 0-based sorted
    values; result = x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)]).
    Returns (group_cols..., prob, quantile). Work is distributed: values are
    counted per (group, value) and located by prefix counts.
    """
    groups = list(group_cols)
    vals = df.filter(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("__v"))
    per_value = vals.groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__c"))
    ranked = running_totals(per_value, [*groups, "__v"], {"__cum": F.col("__c").cast("double")})
    if groups:
        gsize = per_value.groupBy(*groups).agg(F.sum("__c").alias("__n"))
        # Prefix count before each group, from the first value row of the group.
        gstart = ranked.groupBy(*groups).agg(F.min(F.col("__cum") - F.col("__c")).alias("__start"))
        ranked = ranked.join(gsize, groups).join(gstart, groups)
    else:
        total = per_value.agg(F.sum("__c").alias("__n"))
        ranked = ranked.crossJoin(F.broadcast(total)).withColumn("__start", F.lit(0.0))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    cand = (ranked.withColumn("prob", F.explode(prob_arr))
            .withColumn("__h", (F.col("__n") - 1) * F.col("prob"))
            .withColumn("__lo", F.floor("__h"))
            .withColumn("__hi", F.ceil("__h"))
            .withColumn("__first", F.col("__cum") - F.col("__c") - F.col("__start"))
            .withColumn("__last", F.col("__cum") - F.col("__start") - 1))
    lo = cand.filter((F.col("__first") <= F.col("__lo")) & (F.col("__lo") <= F.col("__last")))
    hi = cand.filter((F.col("__first") <= F.col("__hi")) & (F.col("__hi") <= F.col("__last")))
    keys = [*groups, "prob"]
    picked = (lo.select(*keys, "__h", "__lo", F.col("__v").alias("__xlo"))
              .join(hi.select(*keys, F.col("__v").alias("__xhi")), keys))
    return picked.select(*keys, (F.col("__xlo") + (F.col("__h") - F.col("__lo")) * (F.col("__xhi") - F.col("__xlo")))
                         .alias("quantile"))


def with_previous(df: DataFrame, order: Sequence[str], partition_key: str, carry: Sequence[str]) -> DataFrame:
    """Attach the previous row's ``carry`` columns within ``partition_key``.

    A distributed LAG: rows are sorted by range, so a key holding a third of
    all rows still spreads over many tasks, and each range takes over the last
    row before it. Columns are added as ``prev_<name>``; null on a key's first row.
    """
    columns = [partition_key, *order]
    names = [partition_key, *carry]
    kept = df.columns
    ranges = df.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("__pid", F.spark_partition_id())
    ranges = cut_lineage(ranges)
    # One row per range: its last.
    ends = ranges.groupBy("__pid").agg(F.max_by(F.struct(*names), F.struct(*columns)).alias("end")).select("__pid", "end.*").orderBy("__pid").toArrow()
    starts = ends.column("__pid").to_pylist()

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if before is None:
                at = starts.index(batch.column("__pid")[0].as_py())
                before = [ends.column(c).combine_chunks().slice(at - 1, 1) if at else pa.nulls(1, batch.column(c).type) for c in names]
            previous = [pa.concat_arrays([old.cast(batch.column(c).type), batch.column(c).slice(0, batch.num_rows - 1)])
                        for old, c in zip(before, names, strict=True)]
            same = pc.fill_null(pc.equal(previous[0], batch.column(partition_key)), False)
            before = [batch.column(c).slice(batch.num_rows - 1) for c in names]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pc.if_else(same, old, pa.scalar(None, old.type)) for old in previous[1:]],
                [*kept, *(f"prev_{c}" for c in carry)])

    fields = df.schema.fields + [T.StructField(f"prev_{c}", df.schema[c].dataType) for c in carry]
    return ranges.mapInArrow(shift, T.StructType([T.StructField(f.name, f.dataType) for f in fields]))
