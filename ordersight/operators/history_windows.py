"""Point-in-time history features over the order history, and the time split.

Every window here is computed with ``prefix_at_probes``: events and probes of
one key are split into day buckets, so a hot machine, product or shift is
spread over many tasks, and the result equals the plain range window
``[t - d, t)`` exactly (see tests for the brute-force comparison).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR
from ordersight.operators.ordering import global_row_number, prefix_at_probes

TS = "planned_start_ts"

# (kind, key columns, lookback days, cold-start default of its delay rate)
RATE_KINDS = [
    ("product", ["product_id"], 90, K.HISTORY_SEEDS["product_delay_rate_90d"]),
    ("machine", ["machine_id"], 90, K.HISTORY_SEEDS["machine_delay_rate_90d"]),
    ("operator", ["operator_id"], 90, K.HISTORY_SEEDS["operator_delay_rate_90d"]),
    ("product_machine", ["product_id", "machine_id"], 90,
     K.HISTORY_SEEDS["product_x_machine_delay_rate_90d"]),
    ("shift", ["shift_type"], 30, K.HISTORY_SEEDS["shift_delay_rate_30d"]),
]
MIN_HISTORY = 3

# History columns that the windows below read.
WINDOW_INPUTS = ["order_id", TS, "product_id", "machine_id", "operator_id", "shift_type", "is_delayed",
                 "first_pass_pass", "setup_ratio", "delay_minutes"]


def _key(cols: list[str]) -> Column:
    """One string key; null when any part is null."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat(*[F.when(F.col(c).isNotNull(), F.concat(F.lit("\u0001"), F.col(c)))
                      for c in cols])


def trailing_counts(history: DataFrame, kinds: list[tuple[str, list[str], int]],
                    bucket_width: int = MICROS_PER_DAY) -> DataFrame:
    """For each order and kind: rows, delayed, passed and overrun counts over [t - d, t).

    One projection lists every row under each of its keys. An order enters its
    windows at its start and leaves them d later, so the window of an order
    starting at t holds what entered before t less what left before t.
    """
    base = history.select(
        F.unix_micros(TS).alias("t"), "order_id",
        F.col("is_delayed").cast("long").alias("delayed"),
        F.col("first_pass_pass").cast("long").alias("passed"),
        (F.col("setup_ratio") > 1.50).cast("long").alias("overrun"),
        F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), _key(cols).alias("key"),
                                     F.lit(days * MICROS_PER_DAY).alias("span"))
                            for kind, cols, days in kinds])).alias("k")) \
        .select("t", "order_id", "delayed", "passed", "overrun", "k.*") \
        .filter(F.col("key").isNotNull())
    moves = base.select("kind", "key", "order_id", "delayed", "passed", "overrun", F.explode(F.array(
        F.struct(F.col("t").alias("x"), F.lit(1).alias("sign")),
        F.struct((F.col("t") + F.col("span")).alias("x"), F.lit(-1).alias("sign")))).alias("m"))
    s = F.col("m.sign")
    # Counts are asked for where an order enters, so only those rows name it.
    events = moves.select("kind", "key", "m.x", F.when(s == 1, F.col("order_id")).alias("order_id"),
                          s.alias("one"), *[(s * F.col(c)).alias(c) for c in ("delayed", "passed", "overrun")])
    res = prefix_at_probes(events, None, ["kind", "key"], ["x"],
                           [("n", "one", "sum"), ("d", "delayed", "sum"),
                            ("p", "passed", "sum"), ("o", "overrun", "sum")],
                           events_first=False, bucket_width=bucket_width)
    return res.filter(F.col("order_id").isNotNull()).select(
        "order_id", "kind", F.col("n").alias("rows"), F.col("d").alias("delayed"),
        F.col("p").alias("passed"), F.col("o").alias("overrun"))


def _rate(num: str, kind: str, default: float) -> Column:
    rows = F.col(f"{kind}_rows")
    return F.when(rows >= MIN_HISTORY, F.col(f"{kind}_{num}") / rows).otherwise(F.lit(default))


def _wide(history: DataFrame, counts: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per order with the counts of all kinds; an id that repeats gets the sums of its rows.

    The counts of an order come from different tasks, so summing them before the shuffle would
    only widen the rows that are sent.
    """
    aggs = []
    for kind in kinds:
        for m in ("rows", "delayed", "passed", "overrun"):
            aggs.append(F.sum(F.when(F.col("kind") == kind, F.col(m))).alias(f"{kind}_{m}"))
    wide = counts.repartition("order_id").groupBy("order_id").agg(*aggs)
    return history.select("order_id").join(wide, "order_id", "left")


def history_window_features(history: DataFrame, bucket_width: int = MICROS_PER_DAY) -> DataFrame:
    """The seven history-window features per order (delay rates, yield, overrun)."""
    counts = trailing_counts(history, [(k, c, d) for k, c, d, _ in RATE_KINDS], bucket_width)
    wide = _wide(history, counts, [k for k, _, _, _ in RATE_KINDS])
    return wide.select(
        "order_id",
        *[_rate("delayed", k, default).alias(f"{k}_rate") for k, _, _, default in RATE_KINDS],
        _rate("passed", "product", K.HISTORY_SEEDS["product_first_pass_yield_90d"])
        .alias("first_pass_yield"),
        _rate("overrun", "machine", K.HISTORY_SEEDS["machine_setup_overrun_rate_90d"])
        .alias("setup_overrun_rate"))


def rolling_delay_rates(history: DataFrame) -> DataFrame:
    return history_window_features(history).select(
        "order_id", "product_rate", "machine_rate", "operator_rate",
        F.col("product_machine_rate"), "shift_rate")


def rolling_first_pass_yield(history: DataFrame) -> DataFrame:
    counts = trailing_counts(history, [("product", ["product_id"], 90)])
    wide = _wide(history, counts, ["product"])
    return wide.select("order_id", _rate("passed", "product",
                                         K.HISTORY_SEEDS["product_first_pass_yield_90d"])
                       .alias("first_pass_yield"))


def rolling_setup_overrun(history: DataFrame) -> DataFrame:
    counts = trailing_counts(history, [("machine", ["machine_id"], 90)])
    wide = _wide(history, counts, ["machine"])
    return wide.select("order_id", _rate("overrun", "machine",
                                         K.HISTORY_SEEDS["machine_setup_overrun_rate_90d"])
                       .alias("setup_overrun_rate"))


def expanding_machine_delay(history: DataFrame, bucket_width: int = MICROS_PER_DAY) -> DataFrame:
    """Mean delay minutes over the machine's strictly earlier orders, by (planned_start, order_id)."""
    rows = history.filter(F.col("machine_id").isNotNull()).select(
        "machine_id", F.unix_micros(TS).alias("x"), "order_id",
        F.col("delay_minutes").cast("double").alias("minutes"), F.lit(1).alias("one"))
    probes = rows.select("machine_id", "x", "order_id")
    res = prefix_at_probes(rows, probes, ["machine_id"], ["x", "order_id"],
                           [("n", "one", "sum"), ("s", "minutes", "sum")],
                           events_first=False, bucket_width=bucket_width)
    mean = res.select("order_id", F.when(F.col("n") > 0, F.col("s") / F.col("n"))
                      .alias("machine_avg_delay"))
    return history.select("order_id").join(mean, "order_id", "left")


# ---------------------------------------------------------------- time split

def _round_half_even_share(n: Column, percent: int) -> Column:
    """round(percent / 100 * n), ties to even, in exact integer arithmetic."""
    num = n * F.lit(percent)
    q, r = F.floor(num / 100).cast("long"), F.pmod(num, F.lit(100))
    return q + F.when((r > 50) | ((r == 50) & (q % 2 == 1)), 1).otherwise(0)


def positions(history: DataFrame, bucket_width: int = MICROS_PER_HOUR) -> DataFrame:
    """1-based position by (planned_start, order_id), numbered per time bucket."""
    b = history.withColumn("_b", F.floor(F.unix_micros(TS) / F.lit(bucket_width)))
    return global_row_number(b, ["_b"], [F.col(TS).asc(), F.col("order_id").asc()],
                             "position").drop("_b")


def temporal_split(history: DataFrame, train_pct: int = 71, validation_pct: int = 18) -> DataFrame:
    """First round(0.71 n) rows train, next round(0.18 n) validation, rest test."""
    pos = positions(history)
    n = history.agg(F.count(F.lit(1)).alias("_n"))
    cut1 = _round_half_even_share(F.col("_n"), train_pct)
    cut2 = cut1 + _round_half_even_share(F.col("_n"), validation_pct)
    return pos.crossJoin(F.broadcast(n)).withColumn(
        "split", F.when(F.col("position") <= cut1, "train")
        .when(F.col("position") <= cut2, "validation").otherwise("test")).drop("_n")


DELAYED_ONLY_TASKS = ("delay_minutes", "delay_root_cause")


def time_series_folds(split: DataFrame, task: str = "is_delayed", k: int = 5,
                      min_block: int = 50) -> DataFrame:
    """Expanding folds over train rows with equal test blocks aligned to the end."""
    train = split.filter(F.col("split") == "train")
    delayed_only = task in DELAYED_ONLY_TASKS
    if delayed_only:
        train = train.filter(F.col("is_delayed") == 1)
    pos = positions(train.drop("position")).withColumn("p", F.col("position") - 1)
    n = train.agg(F.count(F.lit(1)).alias("n"))
    b0 = F.floor(F.col("n") / (k + 1))
    k_eff = F.when(F.lit(delayed_only) & (b0 < min_block), F.lit(3)).otherwise(F.lit(k))
    sized = n.select("n", k_eff.alias("k")) \
        .withColumn("b", F.floor(F.col("n") / (F.col("k") + 1)).cast("long"))
    rows = pos.crossJoin(F.broadcast(sized)).select(
        "order_id", "p", "n", "k", "b", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("fold"))
    lo = F.col("n") - (F.col("k") - F.col("fold") + 1) * F.col("b")
    hi = F.col("n") - (F.col("k") - F.col("fold")) * F.col("b")
    role = F.when(F.col("p") < lo, "train").when(F.col("p") < hi, "test")
    return rows.select(F.col("fold").cast("long").alias("fold"), "order_id", role.alias("role")) \
        .filter(F.col("role").isNotNull())


def holdout_machine_delay(split: DataFrame) -> DataFrame:
    """Held-out rows get their machine's mean delay minutes over all train rows."""
    train_mean = split.filter((F.col("split") == "train") & F.col("machine_id").isNotNull()) \
        .groupBy("machine_id").agg(F.avg(F.col("delay_minutes").cast("double"))
                                   .alias("machine_avg_delay"))
    held = split.filter(F.col("split") != "train")
    return held.join(train_mean, "machine_id", "left").select("order_id", "machine_avg_delay")


def class_weights(split: DataFrame) -> DataFrame:
    """Per (task, class) training weights: neg / pos for the flag, balanced otherwise."""
    train = split.filter(F.col("split") == "train")
    flag = train.groupBy(F.col("is_delayed").cast("string").alias("class")).count()
    tot = flag.agg(F.sum(F.when(F.col("class") == "0", F.col("count"))).alias("neg"),
                   F.sum(F.when(F.col("class") == "1", F.col("count"))).alias("pos"))
    flag_w = flag.crossJoin(F.broadcast(tot)).select(
        F.lit("is_delayed").alias("task"), "class",
        F.when(F.col("class") == "1",
               F.when(F.coalesce("pos", F.lit(0)) > 0,
                      F.coalesce("neg", F.lit(0)) / F.col("pos")).otherwise(63 / 37))
        .otherwise(F.lit(1.0)).alias("weight"), F.col("count"))

    def balanced(frame: DataFrame, task: str, label: str) -> DataFrame:
        counts = frame.groupBy(F.col(label).alias("class")).count()
        size = counts.agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("k"))
        return counts.crossJoin(F.broadcast(size)).select(
            F.lit(task).alias("task"), "class",
            (F.col("n") / (F.col("k") * F.col("count"))).alias("weight"), F.col("count"))

    return (flag_w.filter(F.col("class").isNotNull())
            .unionByName(balanced(train, "delay_category", "delay_category"))
            .unionByName(balanced(train.filter(F.col("is_delayed") == 1), "delay_root_cause",
                                  "delay_root_cause")))


def background_sample(split: DataFrame, seed: int = 42, size: int = 200) -> DataFrame:
    """Seeded sample of min(size, n) train rows, the same for any partitioning.

    Rows are ranked by a seeded hash of their id and the first ``size`` kept,
    a distributed top-k: every task keeps its own best ``size`` rows.
    """
    train = split.filter(F.col("split") == "train")
    h = F.xxhash64(F.lit(seed), F.col("order_id"))
    return train.select("order_id", h.alias("_h")).orderBy("_h", "order_id").limit(size) \
        .select("order_id")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements stating the same results with plain range windows.

ISO_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
DATED_HISTORY_CTE = f"""
H AS (SELECT *, CASE WHEN regexp_matches(planned_start, '{ISO_RE}')
                     THEN try_cast(planned_start AS TIMESTAMP) END AS ps
      FROM (SELECT DISTINCT * FROM order_history)),
D AS (SELECT *, epoch_us(ps) AS x FROM H WHERE ps IS NOT NULL)
"""

ROLLING_DELAY_RATES_SQL = f"""
WITH {DATED_HISTORY_CTE}
SELECT order_id,
  CASE WHEN product_id IS NULL OR count(*) OVER wp < 3 THEN 0.343
       ELSE avg(is_delayed) OVER wp END AS product_rate,
  CASE WHEN machine_id IS NULL OR count(*) OVER wm < 3 THEN 0.347
       ELSE avg(is_delayed) OVER wm END AS machine_rate,
  CASE WHEN operator_id IS NULL OR count(*) OVER wo < 3 THEN 0.354
       ELSE avg(is_delayed) OVER wo END AS operator_rate,
  CASE WHEN product_id IS NULL OR machine_id IS NULL OR count(*) OVER wpm < 3 THEN 0.342
       ELSE avg(is_delayed) OVER wpm END AS product_machine_rate,
  CASE WHEN shift_type IS NULL OR count(*) OVER ws < 3 THEN 0.358
       ELSE avg(is_delayed) OVER ws END AS shift_rate
FROM D
WINDOW wp AS (PARTITION BY product_id ORDER BY x
              RANGE BETWEEN 7776000000000 PRECEDING AND 1 PRECEDING),
       wm AS (PARTITION BY machine_id ORDER BY x
              RANGE BETWEEN 7776000000000 PRECEDING AND 1 PRECEDING),
       wo AS (PARTITION BY operator_id ORDER BY x
              RANGE BETWEEN 7776000000000 PRECEDING AND 1 PRECEDING),
       wpm AS (PARTITION BY product_id, machine_id ORDER BY x
               RANGE BETWEEN 7776000000000 PRECEDING AND 1 PRECEDING),
       ws AS (PARTITION BY shift_type ORDER BY x
              RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING)
"""

ROLLING_FIRST_PASS_YIELD_SQL = f"""
WITH {DATED_HISTORY_CTE}
SELECT order_id,
  CASE WHEN product_id IS NULL OR count(*) OVER w < 3 THEN 0.916
       ELSE avg(CAST(first_pass_pass AS INTEGER)) OVER w END AS first_pass_yield
FROM D
WINDOW w AS (PARTITION BY product_id ORDER BY x
             RANGE BETWEEN 7776000000000 PRECEDING AND 1 PRECEDING)
"""

ROLLING_SETUP_OVERRUN_SQL = f"""
WITH {DATED_HISTORY_CTE}
SELECT order_id,
  CASE WHEN machine_id IS NULL OR count(*) OVER w < 3 THEN 0.521
       ELSE avg(CASE WHEN setup_ratio > 1.5 THEN 1 ELSE 0 END) OVER w END AS setup_overrun_rate
FROM D
WINDOW w AS (PARTITION BY machine_id ORDER BY x
             RANGE BETWEEN 7776000000000 PRECEDING AND 1 PRECEDING)
"""

EXPANDING_MACHINE_DELAY_SQL = f"""
WITH {DATED_HISTORY_CTE}
SELECT order_id,
  CASE WHEN machine_id IS NULL THEN NULL
       ELSE avg(delay_minutes) OVER (PARTITION BY machine_id ORDER BY ps, order_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  END AS machine_avg_delay
FROM D
"""

SPLIT_CTE = f"""
{DATED_HISTORY_CTE},
P AS (SELECT *, row_number() OVER (ORDER BY ps, order_id) AS position,
             count(*) OVER () AS n FROM D),
C AS (SELECT *, (71 * n) // 100 + CASE WHEN (71 * n) % 100 > 50 OR ((71 * n) % 100 = 50
                  AND ((71 * n) // 100) % 2 = 1) THEN 1 ELSE 0 END AS c1,
               (18 * n) // 100 + CASE WHEN (18 * n) % 100 > 50 OR ((18 * n) % 100 = 50
                  AND ((18 * n) // 100) % 2 = 1) THEN 1 ELSE 0 END AS c2 FROM P),
S AS (SELECT *, CASE WHEN position <= c1 THEN 'train' WHEN position <= c1 + c2
                     THEN 'validation' ELSE 'test' END AS split FROM C)
"""

TEMPORAL_SPLIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT order_id, position, split FROM S
"""

HOLDOUT_MACHINE_DELAY_SQL = f"""
WITH {SPLIT_CTE},
T AS (SELECT machine_id, avg(delay_minutes) AS m FROM S
      WHERE split = 'train' AND machine_id IS NOT NULL GROUP BY 1)
SELECT S.order_id, T.m AS machine_avg_delay
FROM S LEFT JOIN T ON T.machine_id = S.machine_id WHERE S.split <> 'train'
"""

CLASS_WEIGHTS_SQL = f"""
WITH {SPLIT_CTE},
T AS (SELECT * FROM S WHERE split = 'train'),
F AS (SELECT CAST(is_delayed AS VARCHAR) AS class, count(*) AS cnt FROM T GROUP BY 1),
FT AS (SELECT sum(cnt) FILTER (WHERE class = '0') AS neg,
              sum(cnt) FILTER (WHERE class = '1') AS pos FROM F),
SV AS (SELECT delay_category AS class, count(*) AS cnt FROM T GROUP BY 1),
CA AS (SELECT delay_root_cause AS class, count(*) AS cnt FROM T WHERE is_delayed = 1 GROUP BY 1)
SELECT 'is_delayed' AS task, class,
       CASE WHEN class = '1' THEN CASE WHEN coalesce(pos, 0) > 0 THEN coalesce(neg, 0) / pos
                                       ELSE 63 / 37 END ELSE 1.0 END AS weight, cnt AS count
FROM F, FT
UNION ALL
SELECT 'delay_category', class, (SELECT sum(cnt) FROM SV) / ((SELECT count(*) FROM SV) * cnt), cnt
FROM SV
UNION ALL
SELECT 'delay_root_cause', class, (SELECT sum(cnt) FROM CA) / ((SELECT count(*) FROM CA) * cnt), cnt
FROM CA
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH {SPLIT_CTE},
T AS (SELECT order_id, row_number() OVER (ORDER BY ps, order_id) - 1 AS p,
             count(*) OVER () AS n FROM S WHERE split = 'train'),
K AS (SELECT *, n // 6 AS b FROM T),
F AS (SELECT K.*, f.fold FROM K, range(1, 6) f(fold))
SELECT fold, order_id,
       CASE WHEN p < n - (5 - fold + 1) * b THEN 'train' ELSE 'test' END AS role
FROM F WHERE p < n - (5 - fold) * b
"""
