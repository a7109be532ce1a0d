"""Table operators: projection, filters, joins, set operations, aggregates, profiles,
rules, ordering, positions and top-k.

Every operator takes and returns DataFrames and stays lazy, except ``row_index``, which
runs one small job to learn partition sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textweave.session import cut_lineage


def quoted(name: str) -> Column:
    """A column by its exact name, even one holding spaces, dots or brackets."""
    return F.col("`" + name.replace("`", "``") + "`")


def _check_columns(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")


# ---------------------------------------------------------------- projection, filters

def handle_nulls(df: DataFrame, how: str, subset=None, value=None) -> DataFrame:
    """``find`` adds an ``is_null`` flag per column of ``subset``; ``drop`` removes rows
    with a null there; ``fill`` replaces nulls with ``value``."""
    subset = list(subset) if subset else df.columns
    _check_columns(df, subset)
    if how == "find":
        return df.select("*", *[quoted(c).isNull().alias(f"{c}_is_null") for c in subset])
    if how == "drop":
        return df.na.drop(subset=subset)
    if how == "fill":
        return df.na.fill(value, subset=subset)
    raise ValueError("how must be find, drop or fill")


def derive_concat(df: DataFrame, name: str, parts, sep: str = " ") -> DataFrame:
    """Adds or replaces ``name`` with the parts joined by ``sep``; a null part gives
    null, as with plain string addition."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(quoted(p) if isinstance(p, str) else p)
    return df.withColumn(name, F.concat(*cols))


def explode_list(df: DataFrame, list_col: str, as_name: str,
                 differ_from: str | None = None) -> DataFrame:
    """One row per element (an empty or null list gives one null row), renamed, and
    optionally only where the element differs from another column."""
    out = df.withColumn(as_name, F.explode_outer(quoted(list_col)))
    if as_name != list_col:
        out = out.drop(list_col)
    if differ_from:
        out = out.filter(quoted(as_name) != quoted(differ_from))
    return out


# ---------------------------------------------------------------- joins and sets

def inner_join(left: DataFrame, right: DataFrame, on, suffixes=("_x", "_y")) -> DataFrame:
    """Equi-join on shared key names.  Clashing non-key names get suffixes, and null
    keys match each other."""
    on = [on] if isinstance(on, str) else list(on)
    _check_columns(left, on)
    _check_columns(right, on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [quoted(c).alias(c + suffixes[0]) if c in clash else quoted(c) for c in left.columns]
    rsel = [quoted(c).alias(c + suffixes[1]) if c in clash else quoted(c).alias(f"__r_{c}")
            if c in on else quoted(c) for c in right.columns]
    lt, rt = left.select(*lsel), right.select(*rsel)
    cond = reduce(lambda a, b: a & b, [lt[k].eqNullSafe(rt[f"__r_{k}"]) for k in on])
    return lt.join(rt, cond, "inner").drop(*[f"__r_{k}" for k in on])


# ---------------------------------------------------------------- aggregates

def aggregate_column(df: DataFrame, name: str, operation: str) -> DataFrame:
    """``max``, ``min`` or ``mean`` of a numeric column as one double, skipping nulls
    and NaN.  Other operations, unknown or non-numeric columns raise."""
    _check_columns(df, [name])
    if not isinstance(df.schema[name].dataType, T.NumericType):
        raise ValueError(f"column {name} is not numeric")
    fns = {"max": F.max, "min": F.min, "mean": F.avg}
    if operation not in fns:
        raise ValueError("operation must be max, min or mean")
    v = quoted(name).cast("double")
    v = F.when(~F.isnan(v), v)
    return df.agg(fns[operation](v).alias(operation))


def group_count(df: DataFrame, key) -> DataFrame:
    """Rows per key value (a name or an expression); null keys are dropped."""
    k = quoted(key).alias(key) if isinstance(key, str) else key.alias("key")
    return df.select(k).na.drop().groupBy(*df.select(k).columns).count()


def group_collect(df: DataFrame, key: str, value: str, order: str, as_name: str = "values") -> DataFrame:
    """The list of values per group, in ``order``.  The sort happens on each group's
    collected structs, after the map-side partial collection."""
    pairs = F.sort_array(F.collect_list(F.struct(quoted(order).alias("o"), quoted(value).alias("v"))))
    return df.groupBy(quoted(key)).agg(F.transform(pairs, lambda s: s["v"]).alias(as_name))


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """Per numeric column over non-null values: count, mean, sample deviation, min,
    exact interpolated quartiles and max, one row per column."""
    _check_columns(df, columns)
    parts = []
    for c in columns:
        v = quoted(c).cast("double")
        parts.append(df.select(v.alias("v")).agg(
            F.lit(c).alias("column"),
            F.count("v").alias("count"),
            F.avg("v").alias("mean"),
            F.stddev_samp("v").alias("std"),
            F.min("v").alias("min"),
            F.percentile("v", F.lit(0.25)).alias("q25"),
            F.percentile("v", F.lit(0.5)).alias("q50"),
            F.percentile("v", F.lit(0.75)).alias("q75"),
            F.max("v").alias("max"),
        ))
    return reduce(DataFrame.unionByName, parts)


def describe_strings(df: DataFrame, columns) -> DataFrame:
    """Per string column: count of filled values, distinct values (n_unique), the most frequent
    value (smallest on a tie) and its frequency; null and null without a filled value.

    Values are counted by a 128-bit hash, so long texts are no shuffle keys. Only those that may be
    the most frequent one are then compared as text."""
    _check_columns(df, columns)
    value = F.col("kv.value")
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), quoted(c).cast("string").alias("value"))
                                           for c in columns])).alias("kv")).where(value.isNotNull()).select(
        "kv.*", F.xxhash64(value).alias("h1"), F.xxhash64(F.lit(1), value).alias("h2"))
    counts = cut_lineage(values.groupBy("column", "h1", "h2").agg(F.count("*").alias("n")))
    sums = cut_lineage(counts.groupBy("column").agg(F.sum("n").alias("count"), F.count("*").alias("n_unique"), F.max("n").alias("freq")))
    # Where no value repeats, all are the most frequent ones and none has to be looked up.
    single = F.broadcast(sums.where("freq = 1").select("column"))
    tied = counts.join(F.broadcast(sums.where("freq > 1").select("column", F.col("freq").alias("n"))), ["column", "n"])
    candidates = values.join(single, "column", "left_semi").union(values.join(tied, ["column", "h1", "h2"], "left_semi").select(values.columns))
    top = candidates.groupBy("column").agg(F.min("value").alias("top"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(sums, "column", "left").join(top, "column", "left")
            .select("column", F.coalesce("count", F.lit(0)).alias("count"), F.coalesce("n_unique", F.lit(0)).alias("n_unique"), "top", "freq"))


def simple_type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def null_report(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type, null count and the table's row count, from one
    aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(quoted(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"),
                        F.lit(simple_type_name(df.schema[c].dataType)).alias("type"),
                        F.col(f"__null_{i}").alias("n_null"))
               for i, c in enumerate(df.columns)]
    return (row.select(F.explode(F.array(*entries)).alias("e"), F.col("__n").alias("n_rows"))
            .select("e.column", "e.type", "e.n_null", "n_rows"))


def check_constraints(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Violations per named rule in one pass; a rule that is null counts as violated."""
    row = df.agg(*[F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"__r{i}")
                   for i, cond in enumerate(rules.values())])
    entries = [F.struct(F.lit(name).alias("rule"), F.col(f"__r{i}").alias("n_violations"))
               for i, name in enumerate(rules)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def arg_extreme(df: DataFrame, label: str, value: str, largest: bool = True,
                tie_break: str | None = None) -> DataFrame:
    """Label of the row with the largest (or smallest) non-null value; ties go to the
    smallest ``tie_break``.  Two aggregates: the extreme value, then the smallest
    tie-break among the rows holding it, so no step orders the whole table."""
    rows = df.filter(quoted(value).isNotNull())
    tb = quoted(tie_break) if tie_break else F.lit(0)
    extreme = rows.agg((F.max if largest else F.min)(quoted(value)).alias("__x"))
    best = rows.join(F.broadcast(extreme), quoted(value) == F.col("__x"))
    return best.agg(F.min_by(quoted(label), tb).alias(label))


# ---------------------------------------------------------------- order, positions, top-k

def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.  Spark plans this as a
    partial top-k on every partition, so only ``k`` rows per partition move."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group, k: int, order: list[Column],
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with a 1-based rank (planned with a
    per-partition group limit before the shuffle)."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_name) <= k))


def row_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """A dense 0-based position under ``order``, without moving all rows into one task.

    Rows are range-partitioned on the ordering and sorted within partitions, then
    checkpointed so the layout is fixed.  One small job counts rows per partition;
    each row's position is its partition's offset plus its place in the partition.
    Only one number per partition reaches the driver.
    """
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    laid = cut_lineage(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                       .withColumn("__pid", F.spark_partition_id())
                       .withColumn("__mid", F.monotonically_increasing_id()))
    counts = sorted(laid.groupBy("__pid").count().collect())
    offsets, total = [], 0
    for r in counts:
        offsets.append((r["__pid"], total))
        total += r["count"]
    offset_map = (F.create_map(*[x for pid, off in offsets for x in (F.lit(pid), F.lit(off).cast("bigint"))])
                  if offsets else F.create_map().cast("map<int,bigint>"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    within = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (laid.withColumn(name, (F.element_at(offset_map, F.col("__pid")) + within).cast("bigint"))
            .drop("__pid", "__mid"))


def best_earlier(df: DataFrame, keys: list[str], chunk: Column, order: list[str], value: str, name: str,
                 smallest: bool = False) -> DataFrame:
    """df with a column ``name``: the largest (or ``smallest``) non-null ``value`` among the rows
    of the same keys that come before the row in ``order``; null if there is none.

    ``chunk`` must not fall along the order, as the day of a timestamp.  Only the rows of one
    chunk are sorted together; each chunk's best value is then carried to the later chunks, so
    a key that holds most rows is spread over many tasks.  Rows with a null key or chunk are
    left out.
    """
    best, better = (F.min, F.least) if smallest else (F.max, F.greatest)
    rows = df.withColumn("__chunk", chunk).na.drop(subset=[*keys, "__chunk"])
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*keys, "__chunk").agg(best(value).alias("__best"))
               .select(*keys, "__chunk", best("__best").over(before(Window.partitionBy(*keys).orderBy("__chunk"))).alias("__carried")))
    near = best(value).over(before(Window.partitionBy(*keys, "__chunk").orderBy(*order)))
    return (rows.withColumn("__near", near).join(carried, [*keys, "__chunk"])
            .select(*df.columns, better("__near", "__carried").alias(name)))
