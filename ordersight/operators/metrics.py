"""Evaluation aggregates over scored tables: ranking, threshold, calibration and regression metrics.

Operators take a scored DataFrame with a probability ``p`` and a 0/1 label
``y`` (plus optional group columns) instead of a model. Ranking metrics share
one "score table": counts of positives and negatives per distinct score with
the cumulative counts below it, accumulated per score bucket so no single task
has to sort all scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.functions.columns import severity, whole_minutes_late, zero_div
from ordersight.operators.latest import newest_per_key, newest_prediction
from ordersight.operators.ordering import prefix_at_probes

SCORE_SCALE = float(2 ** 40)
SCORE_BUCKET = 2 ** 30  # 1024 buckets over [0, 1]


# ---------------------------------------------------------------- scored sets

def scored_set(orders: DataFrame, predictions: DataFrame, per_version: bool = False) -> DataFrame:
    """Finished orders with their single newest prediction: (order, p, y[, model_version]).

    With ``per_version`` the newest prediction is taken per (model_version, order).
    NaN probabilities are dropped; y = 1 for status 'delayed'.
    """
    finished = orders.filter(F.col("status").isin(*K.FINISHED_STATUSES)).select(
        F.col("id").alias("production_order_id"), "order_number",
        (F.col("status") == "delayed").cast("long").alias("y"))
    cols = ["id", "delay_probability"]
    if per_version:
        newest = newest_per_key(predictions, ["model_version", "production_order_id"],
                                ["created_at", "id"], cols)
    else:
        newest = newest_prediction(predictions, cols)
    p = F.col("delay_probability")
    return newest.join(finished, "production_order_id") \
        .filter(p.isNotNull() & ~F.isnan(p)).withColumn("p", p)


def score_table(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Per (groups, distinct p): pos, neg, pos_below, neg_below, P, N."""
    groups = groups or []
    counts = scored.groupBy(*groups, "p").agg(
        F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg"))
    x = F.floor(F.least(F.greatest(F.col("p"), F.lit(0.0)), F.lit(1.0)) * SCORE_SCALE).cast("long")
    keyed = counts.withColumn("_x", x).withColumn("_g", F.lit(0))
    keys = groups + ["_g"]
    below = prefix_at_probes(keyed.select(*keys, "_x", "p", "pos", "neg"),
                             keyed.select(*keys, "_x", "p", F.col("pos").alias("_pos"),
                                          F.col("neg").alias("_neg")),
                             keys, ["_x", "p"], [("pos_below", "pos", "sum"),
                                                 ("neg_below", "neg", "sum")],
                             events_first=False, bucket_width=SCORE_BUCKET)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    out = below.select(*groups, "p", F.col("_pos").alias("pos"), F.col("_neg").alias("neg"),
                       "pos_below", "neg_below")
    return out.join(totals, groups, "left") if groups else out.crossJoin(F.broadcast(totals))


def _ranking_aggs(target_recall: float = 0.80) -> list[Column]:
    tp = F.col("_P") - F.col("pos_below")
    fp = F.col("_N") - F.col("neg_below")
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, F.col("_P"))
    auc = F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))),
                       F.first("_P").cast("double") * F.first("_N"))
    ap = F.sum(F.when(F.col("pos") > 0, F.try_divide(F.col("pos"), F.col("_P")) * precision).otherwise(0.0))
    best = F.max(F.when(recall >= target_recall, F.struct(precision.alias("pr"), F.col("p").alias("t"))))
    return [auc.alias("auc"), ap.alias("ap"), best.alias("best"),
            F.first("_P").alias("positives"), F.first("_N").alias("negatives")]


def roc_auc(scored: DataFrame, groups: list[str] | None = None,
            fail_on_one_class: bool = True) -> DataFrame:
    """Exact ROC-AUC, ties counting half; one class fails the job (or gives null)."""
    groups = groups or []
    agg = score_table(scored, groups).groupBy(*groups).agg(*_ranking_aggs())
    one_class = (F.col("positives") == 0) | (F.col("negatives") == 0)
    auc = (F.when(one_class, F.raise_error(F.lit("ROC-AUC needs both classes")))
           if fail_on_one_class else F.when(one_class, F.lit(None)))
    return agg.select(*groups, auc.otherwise(F.col("auc")).cast("double").alias("auc"),
                      F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"))


def average_precision(scored: DataFrame) -> DataFrame:
    agg = score_table(scored).agg(*_ranking_aggs())
    return agg.select(F.coalesce("ap", F.lit(0.0)).alias("average_precision"),
                      F.coalesce("ap", F.lit(0.0)).alias("pr_auc"))


def precision_at_recall(scored: DataFrame, target_recall: float = 0.80) -> DataFrame:
    agg = score_table(scored).agg(*_ranking_aggs(target_recall))
    return agg.select(F.coalesce("best.pr", F.lit(0.0)).alias("precision"),
                      F.col("best.t").alias("threshold"))


def _counts_at(cut: float, prefix: str) -> list[Column]:
    pred = F.col("p") >= cut
    return [F.count_if(pred & (F.col("y") == 1)).alias(f"{prefix}tp"),
            F.count_if(pred & (F.col("y") == 0)).alias(f"{prefix}fp"),
            F.count_if(~pred & (F.col("y") == 1)).alias(f"{prefix}fn")]


def _prf(prefix: str):
    tp, fp, fn = (F.col(f"{prefix}{k}") for k in ("tp", "fp", "fn"))
    precision = zero_div(tp, tp + fp)
    recall = zero_div(tp, tp + fn)
    f1 = zero_div(2 * precision * recall, precision + recall)
    return precision, recall, f1


def threshold_metrics(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    groups = groups or []
    agg = scored.groupBy(*groups).agg(*_counts_at(0.5, "a"), *_counts_at(K.EVAL_THRESHOLD, "b"))
    _, _, f1a = _prf("a")
    pb, rb, f1b = _prf("b")
    return agg.select(*groups, f1a.alias("f1_at_050"), pb.alias("precision_at_040"),
                      rb.alias("recall_at_040"), f1b.alias("f1_at_040"))


def brier_score(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    groups = groups or []
    return scored.groupBy(*groups).agg(
        F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"),
        F.count(F.lit(1)).alias("rows"))


def _bin_left_closed(p: Column) -> Column:
    """Bin i holds edge_i <= p < edge_(i+1); the last bin also holds 1.0."""
    inner = K.CALIBRATION_EDGES[1:-1]
    idx = sum((p >= F.lit(e)).cast("int") for e in inner)
    return idx


def _bin_right_closed(p: Column) -> Column:
    """Number of inner edges strictly below p."""
    return sum((p > F.lit(e)).cast("int") for e in K.CALIBRATION_EDGES[1:-1])


def calibration_error(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    groups = groups or []
    per_bin = scored.withColumn("bin", _bin_left_closed(F.col("p"))).groupBy(*groups, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.avg("p").alias("mp"))
    return per_bin.groupBy(*groups).agg(
        (F.sum(F.col("n") * F.abs(F.col("my") - F.col("mp"))) / F.sum("n")).alias("ece"))


def calibration_curve(scored: DataFrame) -> DataFrame:
    per_bin = scored.withColumn("bin", _bin_right_closed(F.col("p")).cast("long")).groupBy("bin") \
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_predicted"),
             F.avg(F.col("y").cast("double")).alias("positive_rate"))
    bins = per_bin.agg(F.count(F.lit(1)).alias("_bins"))
    checked = per_bin.crossJoin(F.broadcast(bins)).withColumn(
        "bin", F.when(F.col("_bins") < 2, F.raise_error(
            F.lit("calibration curve needs at least 2 non-empty bins")).cast("long"))
        .otherwise(F.col("bin")))
    return checked.select("bin", "rows", "mean_predicted", "positive_rate")


def confusion_matrix(scored: DataFrame, cut: float = K.EVAL_THRESHOLD) -> DataFrame:
    """Dense 2 x 2 counts with per-cell precision and recall."""
    spark = scored.sparkSession
    spine = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)],
                                  "actual long, predicted long")
    counts = scored.select(F.col("y").alias("actual"),
                           (F.col("p") >= cut).cast("long").alias("predicted")) \
        .groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    dense = F.broadcast(spine).join(counts, ["actual", "predicted"], "left") \
        .withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    from pyspark.sql import Window
    by_pred = Window.partitionBy("predicted")
    by_actual = Window.partitionBy("actual")
    return dense.select("actual", "predicted", "count",
                        zero_div(F.col("count"), F.sum("count").over(by_pred)).alias("precision"),
                        zero_div(F.col("count"), F.sum("count").over(by_actual)).alias("recall"))


def evaluate_task(scored: DataFrame, groups: list[str]) -> DataFrame:
    """The ten binary metrics per group, as (groups, metric, value) rows."""
    rank = score_table(scored, groups).groupBy(*groups).agg(*_ranking_aggs())
    rank = rank.select(*groups, F.when((F.col("positives") == 0) | (F.col("negatives") == 0),
                                       F.lit(None)).otherwise(F.col("auc")).alias("auc"),
                       F.coalesce("ap", F.lit(0.0)).alias("average_precision"),
                       F.coalesce("ap", F.lit(0.0)).alias("pr_auc"),
                       F.coalesce("best.pr", F.lit(0.0)).alias("precision_at_recall_080"))
    wide = (rank.join(brier_score(scored, groups).drop("rows"), groups)
            .join(calibration_error(scored, groups), groups)
            .join(threshold_metrics(scored, groups), groups))
    metrics = ["auc", "average_precision", "pr_auc", "brier", "ece", "f1_at_050",
               "precision_at_040", "recall_at_040", "f1_at_040", "precision_at_recall_080"]
    return wide.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics])).alias("_m")).select(*groups, "_m.metric", "_m.value")


def model_leaderboard(scored_by_version: DataFrame, gate: float = 0.75) -> DataFrame:
    """Per model version: rows, AUC, Brier, the champion and the quality gate."""
    auc = roc_auc(scored_by_version, ["model_version"], fail_on_one_class=False)
    brier = brier_score(scored_by_version, ["model_version"])
    board = auc.join(brier, "model_version")
    best = board.agg(F.max(F.struct(F.col("auc"), F.col("model_version"))).alias("_best"))
    return board.crossJoin(F.broadcast(best)).select(
        "model_version", F.col("rows").cast("long").alias("rows"), "auc", "brier",
        (F.col("auc").isNotNull() & (F.col("model_version") == F.col("_best.model_version")))
        .alias("champion"),
        F.coalesce(F.col("auc") >= gate, F.lit(False)).alias("passes"))


def exemplar_orders(orders: DataFrame, predictions: DataFrame) -> DataFrame:
    """The highest-scoring order and the lowest-scoring order that finished on time."""
    newest = newest_prediction(predictions, ["id", "delay_probability"])
    p = F.col("delay_probability")
    rows = newest.filter(p.isNotNull() & ~F.isnan(p)).join(
        orders.select(F.col("id").alias("production_order_id"), "order_number", "status"),
        "production_order_id")
    picks = rows.agg(
        F.min_by(F.struct("order_number", p.alias("probability"), "status"),
                 F.struct((-p).alias("k"), F.col("order_number"))).alias("highest"),
        F.min_by(F.when(F.col("status") == "completed",
                        F.struct("order_number", p.alias("probability"), "status")),
                 F.when(F.col("status") == "completed",
                        F.struct(p.alias("k"), F.col("order_number")))).alias("lowest_on_time"))
    out = picks.select(F.explode(F.array(
        F.struct(F.lit("highest").alias("kind"), F.col("highest").alias("r")),
        F.struct(F.lit("lowest_on_time").alias("kind"), F.col("lowest_on_time").alias("r"))))
        .alias("x"))
    return out.filter(F.col("x.r").isNotNull()).select(
        "x.kind", "x.r.order_number", "x.r.probability", "x.r.status")


# ---------------------------------------------------------------- regression and classes

def regression_metrics(orders: DataFrame, predictions: DataFrame) -> DataFrame:
    """MAE, RMSE and R² of the newest estimate against actual minutes late, raw and log1p."""
    delayed = orders.filter((F.col("status") == "delayed") & F.col("actual_end").isNotNull()) \
        .select(F.col("id").alias("production_order_id"),
                whole_minutes_late("actual_end", "planned_end").cast("double").alias("a"))
    newest = newest_prediction(predictions, ["id", "delay_minutes_estimate"])
    rows = delayed.join(newest, "production_order_id") \
        .filter(F.col("delay_minutes_estimate").isNotNull()) \
        .select("a", F.col("delay_minutes_estimate").alias("e"))
    rows = rows.withColumn("la", F.log1p("a")).withColumn("le", F.log1p("e"))

    def trio(a: str, e: str, prefix: str) -> list[Column]:
        mse = F.avg(F.pow(F.col(a) - F.col(e), 2))
        var = F.var_pop(a)
        return [F.avg(F.abs(F.col(a) - F.col(e))).alias(f"{prefix}mae"),
                F.sqrt(mse).alias(f"{prefix}rmse"),
                F.when(var == 0, F.lit(None)).otherwise(1 - mse / var).alias(f"{prefix}r2")]

    return rows.agg(*trio("a", "e", ""), *trio("la", "le", "log_"),
                    F.count(F.lit(1)).alias("rows"))


def class_report(labelled: DataFrame, actual: str = "actual", predicted: str = "predicted",
                 low_recall: float = 0.40, rare: int = 10) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted F1 rows."""
    pairs = labelled.groupBy(F.col(actual).alias("a"), F.col(predicted).alias("p")).count()
    per_actual = pairs.groupBy(F.col("a").alias("class")).agg(F.sum("count").alias("support"))
    per_pred = pairs.groupBy(F.col("p").alias("class")).agg(F.sum("count").alias("npred"))
    tp = pairs.filter(F.col("a") == F.col("p")).select(F.col("a").alias("class"),
                                                       F.col("count").alias("tp"))
    classes = per_actual.select("class").union(per_pred.select("class")).distinct()
    per = (classes.join(per_actual, "class", "left").join(per_pred, "class", "left")
           .join(tp, "class", "left")
           .select("class", F.coalesce("support", F.lit(0)).cast("long").alias("support"),
                   F.coalesce("npred", F.lit(0)).alias("npred"), F.coalesce("tp", F.lit(0)).alias("tp")))
    precision = zero_div(F.col("tp"), F.col("npred"))
    recall = zero_div(F.col("tp"), F.col("support"))
    per = per.select("class", precision.alias("precision"), recall.alias("recall"),
                     zero_div(2 * precision * recall, precision + recall).alias("f1"), "support")
    per = per.select("*", (F.col("recall") < low_recall).alias("low_recall"),
                     (F.col("support") < rare).alias("rare"))
    null_d, null_b = F.lit(None).cast("double"), F.lit(None).cast("boolean")
    avgs = per.agg(F.avg("f1").alias("macro"),
                   zero_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted"),
                   F.sum("support").alias("n"))
    rows = avgs.select(F.explode(F.array(
        F.struct(F.lit("macro_avg").alias("class"), F.col("macro").alias("f1")),
        F.struct(F.lit("weighted_avg").alias("class"), F.col("weighted").alias("f1")))).alias("r"),
        F.col("n"))
    extra = rows.select("r.class", null_d.alias("precision"), null_d.alias("recall"), "r.f1",
                        F.lit(None).cast("long").alias("support"), null_b.alias("low_recall"),
                        null_b.alias("rare"))
    return per.unionByName(extra)


def classification_report(orders: DataFrame, predictions: DataFrame) -> DataFrame:
    """Severity from actual minutes against severity from the newest estimate."""
    done = orders.filter(F.col("status").isin(*K.FINISHED_STATUSES) & F.col("actual_end").isNotNull()) \
        .select(F.col("id").alias("production_order_id"),
                severity(whole_minutes_late("actual_end", "planned_end")).alias("actual"))
    newest = newest_prediction(predictions, ["id", "delay_minutes_estimate"])
    est = F.coalesce(F.col("delay_minutes_estimate").cast("long"), F.lit(0))
    rows = done.join(newest, "production_order_id").select(
        "actual", severity(F.greatest(est, F.lit(0))).alias("predicted"))
    return class_report(rows)


def multiclass_auc(labelled: DataFrame, classes: list[str], label: str = "label",
                   probabilities: str = "probabilities") -> DataFrame:
    """Support-weighted one-vs-rest ROC-AUC; null unless every trained class is among the labels."""
    exploded = labelled.select(F.col(label).alias("_label"), F.posexplode(probabilities)
                               .alias("_i", "p"))
    names = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("_i") + 1)
    ovr = exploded.select(names.alias("class"), "p",
                          (F.col("_label") == names).cast("long").alias("y"))
    per_class = roc_auc(ovr, ["class"], fail_on_one_class=False)
    found = F.count_if(F.col("positives") > 0)
    mean = F.try_divide(F.sum(F.col("auc") * F.col("positives")), F.sum("positives"))
    return per_class.agg(F.when(found == len(classes), mean).alias("auc"), found.alias("classes"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements with brute-force pair counts and per-threshold subqueries.

SCORED_CTE = """
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY production_order_id
                                                  ORDER BY created_at DESC, id DESC) rn
                     FROM delay_predictions) WHERE rn = 1),
S AS (SELECT o.order_number, n.delay_probability AS p,
             CASE WHEN o.status = 'delayed' THEN 1 ELSE 0 END AS y
      FROM n JOIN production_orders o ON o.id = n.production_order_id
      WHERE o.status IN ('completed', 'delayed') AND isfinite(n.delay_probability))
"""

ROC_AUC_SQL = f"""
WITH {SCORED_CTE}
SELECT (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END)
        FROM S a, S b WHERE a.y = 1 AND b.y = 0)
       / ((SELECT count(*) FROM S WHERE y = 1) * (SELECT count(*) FROM S WHERE y = 0)) AS auc,
       (SELECT count(*) FROM S WHERE y = 1) AS positives,
       (SELECT count(*) FROM S WHERE y = 0) AS negatives
"""

THRESHOLDS_CTE = f"""
{SCORED_CTE},
T AS (SELECT p AS t, sum(y) AS pos_t FROM S GROUP BY p),
M AS (SELECT t, pos_t, (SELECT sum(y) FROM S WHERE p >= t) AS tp,
             (SELECT count(*) FROM S WHERE p >= t) AS np,
             (SELECT sum(y) FROM S) AS ptot FROM T),
R AS (SELECT *, tp / np AS prec, tp / ptot AS rec FROM M)
"""

AVERAGE_PRECISION_SQL = f"""
WITH {THRESHOLDS_CTE}
SELECT coalesce(sum(pos_t / ptot * prec), 0.0) AS average_precision,
       coalesce(sum(pos_t / ptot * prec), 0.0) AS pr_auc FROM R
"""

PRECISION_AT_RECALL_SQL = f"""
WITH {THRESHOLDS_CTE},
B AS (SELECT max(prec) AS best FROM R WHERE rec >= 0.8)
SELECT coalesce(B.best, 0.0) AS precision,
       (SELECT max(t) FROM R WHERE rec >= 0.8 AND prec = B.best) AS threshold
FROM B
"""

THRESHOLD_METRICS_SQL = f"""
WITH {SCORED_CTE},
C AS (SELECT count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS atp,
             count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS afp,
             count(*) FILTER (WHERE p < 0.5 AND y = 1) AS afn,
             count(*) FILTER (WHERE p >= 0.4 AND y = 1) AS btp,
             count(*) FILTER (WHERE p >= 0.4 AND y = 0) AS bfp,
             count(*) FILTER (WHERE p < 0.4 AND y = 1) AS bfn FROM S),
Q AS (SELECT coalesce(atp / nullif(atp + afp, 0), 0) AS ap_, coalesce(atp / nullif(atp + afn, 0), 0) AS ar,
             coalesce(btp / nullif(btp + bfp, 0), 0) AS bp, coalesce(btp / nullif(btp + bfn, 0), 0) AS br
      FROM C)
SELECT coalesce(2 * ap_ * ar / nullif(ap_ + ar, 0), 0) AS f1_at_050, bp AS precision_at_040,
       br AS recall_at_040, coalesce(2 * bp * br / nullif(bp + br, 0), 0) AS f1_at_040 FROM Q
"""

BRIER_SCORE_SQL = f"""
WITH {SCORED_CTE}
SELECT avg((p - y) * (p - y)) AS brier, count(*) AS rows FROM S
"""

EDGES_SQL = ("[0.1, 0.2, 0.30000000000000004, 0.4, 0.5, 0.6000000000000001, "
             "0.7000000000000001, 0.8, 0.9]")

CALIBRATION_ERROR_SQL = f"""
WITH {SCORED_CTE},
B AS (SELECT len(list_filter({EDGES_SQL}::DOUBLE[], lambda e: p >= e)) AS bin, p, y FROM S),
G AS (SELECT bin, count(*) AS n, avg(y) AS my, avg(p) AS mp FROM B GROUP BY bin)
SELECT sum(n * abs(my - mp)) / sum(n) AS ece FROM G
"""

CALIBRATION_CURVE_SQL = f"""
WITH {SCORED_CTE},
B AS (SELECT len(list_filter({EDGES_SQL}::DOUBLE[], lambda e: p > e)) AS bin, p, y FROM S)
SELECT bin, count(*) AS rows, avg(p) AS mean_predicted, avg(y) AS positive_rate
FROM B GROUP BY bin
"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE},
sp AS (SELECT a AS actual, b AS predicted FROM range(2) r(a), range(2) q(b)),
c AS (SELECT sp.actual, sp.predicted,
             (SELECT count(*) FROM S WHERE y = sp.actual
                AND (CASE WHEN p >= 0.4 THEN 1 ELSE 0 END) = sp.predicted) AS count FROM sp)
SELECT actual, predicted, count,
       coalesce(count / nullif(sum(count) OVER (PARTITION BY predicted), 0), 0) AS precision,
       coalesce(count / nullif(sum(count) OVER (PARTITION BY actual), 0), 0) AS recall
FROM c
"""

EXEMPLAR_ORDERS_SQL = """
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY production_order_id
                                                       ORDER BY created_at DESC, id DESC) rn
                          FROM delay_predictions) WHERE rn = 1),
j AS (SELECT o.order_number, n.delay_probability AS probability, o.status
      FROM n JOIN production_orders o ON o.id = n.production_order_id
      WHERE isfinite(n.delay_probability))
SELECT * FROM (SELECT 'highest' AS kind, order_number, probability, status FROM j
               ORDER BY probability DESC, order_number LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'lowest_on_time', order_number, probability, status FROM j
               WHERE status = 'completed' ORDER BY probability, order_number LIMIT 1)
"""

REGRESSION_METRICS_SQL = """
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY production_order_id
                                                       ORDER BY created_at DESC, id DESC) rn
                          FROM delay_predictions) WHERE rn = 1),
r AS (SELECT CAST(greatest(floor((epoch_us(o.actual_end) - epoch_us(o.planned_end)) / 60000000), 0)
                  AS DOUBLE) AS a, n.delay_minutes_estimate AS e
      FROM production_orders o JOIN n ON n.production_order_id = o.id
      WHERE o.status = 'delayed' AND o.actual_end IS NOT NULL
        AND n.delay_minutes_estimate IS NOT NULL),
l AS (SELECT a, e, ln(1 + a) AS la, ln(1 + e) AS le FROM r)
SELECT avg(abs(a - e)) AS mae, sqrt(avg((a - e) * (a - e))) AS rmse,
       CASE WHEN var_pop(a) = 0 THEN NULL ELSE 1 - avg((a - e) * (a - e)) / var_pop(a) END AS r2,
       avg(abs(la - le)) AS log_mae, sqrt(avg((la - le) * (la - le))) AS log_rmse,
       CASE WHEN var_pop(la) = 0 THEN NULL ELSE 1 - avg((la - le) * (la - le)) / var_pop(la) END
         AS log_r2,
       count(*) AS rows
FROM l
"""

MODEL_LEADERBOARD_SQL = """
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version, production_order_id
                                                       ORDER BY created_at DESC, id DESC) rn
                          FROM delay_predictions) WHERE rn = 1),
S AS (SELECT n.model_version AS v, n.delay_probability AS p,
             CASE WHEN o.status = 'delayed' THEN 1 ELSE 0 END AS y
      FROM n JOIN production_orders o ON o.id = n.production_order_id
      WHERE o.status IN ('completed', 'delayed') AND isfinite(n.delay_probability)),
A AS (SELECT v, count(*) AS rows, avg((p - y) * (p - y)) AS brier,
             count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM S GROUP BY v),
U AS (SELECT a.v, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS w
      FROM S a JOIN S b ON a.v = b.v AND a.y = 1 AND b.y = 0 GROUP BY a.v),
B AS (SELECT A.v, A.rows, CASE WHEN pos = 0 OR neg = 0 THEN NULL ELSE U.w / (pos * neg) END AS auc,
             A.brier FROM A LEFT JOIN U ON U.v = A.v)
SELECT v AS model_version, rows, auc, brier,
       auc IS NOT NULL AND v = (SELECT v FROM B WHERE auc IS NOT NULL
                                ORDER BY auc DESC, v DESC LIMIT 1) AS champion,
       coalesce(auc >= 0.75, false) AS passes
FROM B
"""
