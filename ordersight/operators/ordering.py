"""Order-dependent building blocks that never funnel a key or the whole table into one task.

Spark's windows partition by their key, so a window over a hot key (one machine
holding a large share of all rows) or over the whole table (a global position)
runs in a single task. The helpers here split the order into buckets (a time
slice or a score range), aggregate each bucket into a small totals table,
accumulate that table, and finish with a window inside each bucket. The
result equals the plain window exactly; only the parallelism differs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.columns import MICROS_PER_DAY

_SIDE = "_side"
_BUCKET = "_bucket"
_OPENS = "_opens"


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Left join on equal ``cols``, nulls included; without ``cols``, ``right`` is one row for all."""
    if not cols:
        return left.crossJoin(F.broadcast(right))
    names = {c: f"_right_{c}" for c in cols}
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()])
    return left.join(right.withColumnsRenamed(names), same, "left").drop(*names.values())


def global_row_number(df: DataFrame, bucket_cols: list[str], order_cols: list[Column],
                      name: str = "rank") -> DataFrame:
    """Attach a 1-based position in the total order ``order_cols``.

    ``bucket_cols`` are columns of ``df`` whose ascending (nulls first) order is
    consistent with ``order_cols``: every row of an earlier bucket sorts before
    every row of a later one. Each bucket is numbered in its own task and the
    bucket sizes, accumulated on a small table, give the offsets.
    """
    counts = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy(*[F.col(c).asc_nulls_first() for c in bucket_cols]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket_cols,
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*bucket_cols).orderBy(*order_cols)
    return (_null_safe_join(df, offsets, bucket_cols)
            .withColumn(name, (F.row_number().over(within) + F.col("_offset")).cast("long"))
            .drop("_offset"))


def row_number_per_key(df: DataFrame, keys: list[str], order: list[str], name: str = "position",
                       bucket_width: int = MICROS_PER_DAY) -> DataFrame:
    """1-based position of each row within its key by ``order`` (a unique order).

    ``order[0]`` is a long; the position is one plus the rows of the key that
    come strictly earlier, counted with bucketed prefix sums, so a hot key is
    numbered by many tasks.
    """
    marked = df.withColumn("_one", F.lit(1))
    res = prefix_at_probes(marked.select(*keys, *order, "_one"), df, keys, order,
                           [("_before", "_one", "sum")], events_first=False,
                           bucket_width=bucket_width)
    return res.withColumn(name, (F.col("_before") + 1).cast("long")).drop("_before")


def prefix_at_probes(events: DataFrame, probes: DataFrame | None, keys: list[str],
                     order: list[str], aggs: list[tuple[str, str, str]],
                     events_first: bool, bucket_width: int = MICROS_PER_DAY) -> DataFrame:
    """For each probe row, aggregate the events of its key that precede it.

    ``order[0]`` is a long (for example epoch microseconds) and the remaining
    order columns break ties. With ``events_first`` an event at the same
    position as a probe counts for it (``<=``); otherwise it does not (``<``).
    ``aggs`` lists (output, event column, 'sum' | 'max'); sums of nothing are 0,
    maxima of nothing are null. Probe columns other than keys and order are
    carried through unchanged. Work is split by (key, order[0] div bucket_width),
    so a hot key is spread over its time buckets.

    Without ``probes`` every event is a probe as well, and ``order[0]`` alone tells
    which events precede it. That moves each row once instead of once per role.
    """
    if probes is None:
        return _prefix_at_events(events, keys, order[0], aggs, events_first, bucket_width)
    ev_side, pr_side = (0, 1) if events_first else (1, 0)
    value_cols = list(dict.fromkeys(v for _, v, _ in aggs))
    payload = [c for c in probes.columns if c not in keys and c not in order]
    ev = events.select(*keys, *order, *value_cols).withColumn(_SIDE, F.lit(ev_side))
    pr = probes.withColumn(_SIDE, F.lit(pr_side))
    union = ev.unionByName(pr, allowMissingColumns=True) \
        .withColumn(_BUCKET, F.floor(F.col(order[0]) / F.lit(bucket_width)))

    def agg_fn(kind: str):
        return F.sum if kind == "sum" else F.max

    totals = union.groupBy(*keys, _BUCKET).agg(
        *[agg_fn(kind)(v).alias(f"_t_{out}") for out, v, kind in aggs])
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, _BUCKET, *[
        agg_fn(kind)(f"_t_{out}").over(before).alias(f"_p_{out}") for out, _, kind in aggs])

    running = Window.partitionBy(*keys, _BUCKET).orderBy(*order, _SIDE) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ran = union.select(*keys, *order, _BUCKET, _SIDE, *payload, *[
        agg_fn(kind)(v).over(running).alias(f"_r_{out}") for out, v, kind in aggs]) \
        .filter(F.col(_SIDE) == pr_side)
    joined = _null_safe_join(ran, prefix, keys + [_BUCKET])
    outs = []
    for out, _, kind in aggs:
        r, p = F.col(f"_r_{out}"), F.col(f"_p_{out}")
        if kind == "sum":
            outs.append((F.coalesce(r, F.lit(0)) + F.coalesce(p, F.lit(0))).alias(out))
        else:
            outs.append(F.greatest(r, p).alias(out))
    return joined.select(*keys, *order, *payload, *outs)


def _prefix_at_events(events: DataFrame, keys: list[str], x: str, aggs: list[tuple[str, str, str]],
                      same_x: bool, bucket_width: int) -> DataFrame:
    """Each event with aggregates of its key's events at a smaller ``x``, or also at the same one.

    Every bucket gets one more row, without ``x`` and so ahead of the others, that holds the
    totals of the buckets before it. The window adds them up, and no join is needed.
    """
    agg_fn = {"sum": F.sum, "max": F.max}
    rows = events.select("*", *[F.col(v).alias(f"_v_{out}") for out, v, _ in aggs],
                         F.floor(F.col(x) / F.lit(bucket_width)).alias(_BUCKET), F.lit(False).alias(_OPENS))
    totals = rows.groupBy(*keys, _BUCKET).agg(
        *[agg_fn[kind](f"_v_{out}").alias(f"_t_{out}") for out, _, kind in aggs])
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    openings = totals.select(*keys, _BUCKET, F.lit(True).alias(_OPENS), *[
        agg_fn[kind](f"_t_{out}").over(before).alias(f"_v_{out}") for out, _, kind in aggs])

    running = Window.partitionBy(*keys, _BUCKET).orderBy(x) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow if same_x else -1)
    found = [(out, kind, agg_fn[kind](f"_v_{out}").over(running)) for out, _, kind in aggs]
    return rows.unionByName(openings, allowMissingColumns=True).select(
        *events.columns, _OPENS,
        *[(F.coalesce(v, F.lit(0)) if kind == "sum" else v).alias(out) for out, kind, v in found]) \
        .filter(~F.col(_OPENS)).drop(_OPENS)


def cumulative_counts(counts: DataFrame, groups: list[str], value: str, count: str,
                      buckets: int = 64, accuracy: int = 1000) -> DataFrame:
    """Per (groups, value): ``up_to``, the rows with at most this value, and ``total``, all rows.

    ``counts`` has one row per distinct value. Approximate quantiles cut each group into ranges;
    running sums inside a range and the totals of the ranges before it give exact counts without
    gathering a group.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*groups).agg(
        F.array_distinct(F.percentile_approx(value, probs, accuracy)).alias("_edges"), F.sum(count).alias("total"))
    keyed = _null_safe_join(counts, edges, groups) \
        .withColumn("_b", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")
    inside = Window.partitionBy(*groups, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy(*groups, "_b").agg(F.sum(count).alias("_t")) \
        .select(*groups, "_b", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_o"))
    return _null_safe_join(keyed.withColumn("_r", F.sum(count).over(inside)), offsets, [*groups, "_b"]) \
        .select(*groups, value, count, (F.col("_r") + F.col("_o")).alias("up_to"), "total")


def exact_percentiles(df: DataFrame, groups: list[str], value: str, quantiles: list[float],
                      buckets: int = 64, accuracy: int = 1000) -> DataFrame:
    """Exact percentiles with linear interpolation at rank (n - 1) q, per group.

    Values first collapse to (value, count) pairs, whose cumulative counts tell which ranks each
    value holds. The two values around a target rank are then picked by an aggregate, so no
    group is ever gathered in one place, whatever its size. Returns (groups..., q, percentile,
    n); nulls are ignored and a group without values gives no rows.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    counts = rows.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = cumulative_counts(counts, groups, "_v", "_c", buckets, accuracy)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("up_to") - F.col("_c")) & (rank < F.col("up_to")), F.col("_v")))

    places = [(F.col("total") - 1) * F.lit(float(q)) for q in quantiles]
    picked = ranked.groupBy(*groups).agg(
        F.max("total").alias("n"),
        F.array(*[F.struct(F.lit(float(q)).alias("q"), F.max(place - F.floor(place)).alias("part"),
                           value_at(F.floor(place)).alias("low"), value_at(F.ceil(place)).alias("high"))
                  for q, place in zip(quantiles, places)]).alias("_found"))
    low, high = F.col("_p.low"), F.col("_p.high")
    return picked.filter(F.col("n").isNotNull()).select(*groups, F.explode("_found").alias("_p"), "n").select(
        *groups, "_p.q", F.when(low == high, low).otherwise(low + F.col("_p.part") * (high - low)).alias("percentile"), "n")
