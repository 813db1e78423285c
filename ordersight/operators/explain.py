"""Explanations: per-feature contributions, top factors, narratives and global importance.

The binary delay model is a logistic regression, so the interventional
Shapley value of feature j against a background set is exactly
``coef_j * (x_j - mean_background(x_j))`` in log-odds: a column expression,
no Python in the hot path. Contributions of each order add up to its log-odds
minus the mean log-odds of the background rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import constants as K

FACTOR_TYPE = ("struct<feature_name:string,human_label:string,value:double,"
               "shap_contribution:double,direction:string,magnitude:string>")


def linear_coefficients(model: PipelineModel) -> tuple[list[float], float]:
    lr = model.stages[-1]
    return [float(c) for c in lr.coefficients.toArray()], float(lr.intercept)


def background_means(model: PipelineModel, background: DataFrame) -> list[float]:
    """Mean of each model-matrix column over the transformed background rows."""
    prepared = model.stages[0].transform(background)
    arr = vector_to_array("features")
    row = prepared.select(arr.alias("_v")).agg(
        *[F.avg(F.col("_v")[i]).alias(f"m{i}") for i in range(len(K.MODEL_MATRIX))]).first()
    return [float(row[f"m{i}"]) for i in range(len(K.MODEL_MATRIX))]


def contribution_columns(coefs: list[float], means: list[float],
                         vector: str = "features") -> dict[str, Column]:
    return array_contributions(coefs, means, vector_to_array(vector))


def array_contributions(coefs: list[float], means: list[float], arr: Column) -> dict[str, Column]:
    """coef x (x - background mean) per model column, from the model matrix as an array."""
    return {f: F.lit(c) * (arr[i] - F.lit(m))
            for i, (f, c, m) in enumerate(zip(K.MODEL_MATRIX, coefs, means))}


def feature_attributions(model: PipelineModel, rows: DataFrame, background: DataFrame,
                         key: str = "order_id") -> DataFrame:
    """(key, feature, contribution) for every row and each of the 44 model features."""
    coefs, _ = linear_coefficients(model)
    means = background_means(model, background)
    prepared = model.stages[0].transform(rows)
    # The preprocessed rows carry the 44 named matrix columns the vector is built from.
    contrib = array_contributions(coefs, means, F.array(*[F.col(f) for f in K.MODEL_MATRIX]))
    wide = prepared.select(key, *[e.alias(f) for f, e in contrib.items()])
    return wide.unpivot([key], K.MODEL_MATRIX, "feature", "contribution")


def _magnitude(ratio: Column) -> Column:
    return F.when(ratio >= 0.5, "high").when(ratio >= 0.2, "medium").otherwise("low")


def ranked_factors(entries: Column, top: int = 3) -> tuple[Column, Column]:
    """From an array of (feature, contribution, value) structs: top risks and top mitigators.

    Risks are positive contributions, largest first; mitigators negative, most
    negative first; ties by feature name; magnitude relative to the row's
    largest absolute contribution.
    """
    peak = F.aggregate(entries, F.lit(0.0), lambda acc, e: F.greatest(acc, F.abs(e["contribution"])))

    def build(sign: int) -> Column:
        chosen = F.filter(entries, lambda e: e["contribution"] > 0 if sign > 0
                          else e["contribution"] < 0)
        keyed = F.transform(chosen, lambda e: F.struct(
            (F.lit(-sign) * e["contribution"]).alias("k"), e["feature"].alias("feature"),
            e["contribution"].alias("contribution"), e["value"].alias("value")))
        top_n = F.slice(F.array_sort(keyed), 1, top)
        return F.transform(top_n, lambda e: F.struct(
            e["feature"].alias("feature_name"),
            e["contribution"].alias("contribution"),
            e["value"].alias("value"),
            F.lit("increases_risk" if sign > 0 else "decreases_risk").alias("direction"),
            _magnitude(F.abs(e["contribution"]) / peak).alias("magnitude")))

    return build(1), build(-1)


def parse_contributions(json_text: Column) -> Column:
    """JSON object text (feature -> contribution) as an array of (feature, contribution, value)."""
    m = F.from_json(json_text, "map<string,double>")
    return F.transform(F.map_entries(m), lambda e: F.struct(
        e["key"].alias("feature"), e["value"].alias("contribution"),
        F.lit(None).cast("double").alias("value")))


def top_factors(predictions: DataFrame, top: int = 3) -> DataFrame:
    """Each prediction's strongest risk and mitigating factors from its stored contributions."""
    rows = predictions.filter(F.col("shap_values").isNotNull()).select(
        "id", parse_contributions(F.col("shap_values")).alias("_e"))
    risks, mitigators = ranked_factors(F.col("_e"), top)
    both = rows.select("id", F.explode(F.array(
        F.struct(F.lit("risk").alias("kind"), risks.alias("f")),
        F.struct(F.lit("mitigating").alias("kind"), mitigators.alias("f")))).alias("k"))
    return both.select("id", "k.kind", F.posexplode("k.f").alias("pos", "x")).select(
        F.col("id").alias("prediction_id"), "kind", (F.col("pos") + 1).cast("long").alias("position"),
        "x.feature_name", "x.contribution", "x.direction", "x.magnitude")


def global_importance(predictions: DataFrame) -> DataFrame:
    """Mean absolute stored contribution per feature, ranked from 1."""
    rows = predictions.filter(F.col("shap_values").isNotNull()).select(
        F.explode(F.from_json("shap_values", "map<string,double>")).alias("feature", "c"))
    agg = rows.groupBy("feature").agg(F.avg(F.abs("c")).alias("mean_abs"),
                                      F.count("c").alias("predictions"))
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))
    return agg.select("feature", "mean_abs", F.col("predictions").cast("long").alias("predictions"),
                      F.row_number().over(w).cast("long").alias("rank"))


def whole_percent(share: Column) -> Column:
    """A share of 0 to 1 in whole percent, half to even on its exact binary value."""
    one = 1 << 62  # a power of two, so the product is exact
    scaled = (share * float(one)).cast("long").cast("decimal(20,0)") * 100
    whole = F.floor(scaled / one).cast("long")
    twice = (scaled - whole.cast("decimal(20,0)") * one) * 2
    return whole + ((twice > one) | (twice == one) & (whole % 2 == 1)).cast("long")


def narrative(confidence: Column, probability: Column, risks: Column, mitigators: Column,
              cause: Column, minutes: Column) -> Column:
    """Four sentences separated by a blank line, from stored or freshly scored fields."""
    pct = whole_percent(probability)
    s1 = F.format_string("This order has a %s risk of delay (%d%% probability).", confidence, pct)
    r2 = F.slice(F.coalesce(risks, F.array()), 1, 2)
    s2 = F.when(F.size(r2) == 0, F.lit("No significant risk factors were identified.")).otherwise(
        F.concat(F.lit("The main risk factors are: "), F.array_join(F.transform(
            r2, lambda f: F.format_string("%s (%s impact)", f["human_label"], f["magnitude"])),
            ", "), F.lit(".")))
    m2 = F.slice(F.coalesce(mitigators, F.array()), 1, 2)
    s3 = F.when(F.size(m2) == 0, F.lit("No significant risk mitigators were identified.")).otherwise(
        F.concat(F.lit("Risk is partially offset by: "),
                 F.array_join(F.transform(m2, lambda f: F.lower(f["human_label"])), ", "),
                 F.lit(".")))
    cause_text = F.regexp_replace(F.coalesce(cause, F.lit("unknown")), "_", " ")
    s4 = F.concat(F.lit("If delayed, the predicted root cause is "), cause_text, F.when(
        minutes.isNull(), F.lit(".")).otherwise(F.format_string(
            " with an estimated delay of %d minutes.", F.bround(minutes, 0).cast("long"))))
    return F.concat_ws("\n\n", s1, s2, s3, s4)


def risk_narratives(predictions: DataFrame) -> DataFrame:
    p = F.col("delay_probability")
    rows = predictions.filter(p.isNotNull() & ~F.isnan(p))
    return rows.select(F.col("id").alias("prediction_id"), narrative(
        F.col("confidence"), p, F.col("top_risk_factors"), F.col("mitigating_factors"),
        F.col("root_cause"), F.col("delay_minutes_estimate")).alias("narrative"))


def factor_structs(factors: Column) -> Column:
    """Ranked factors in the stored prediction-log layout, with display labels."""
    labels = F.create_map(*[x for f in K.MODEL_MATRIX for x in (F.lit(f), F.lit(K.human_label(f)))])
    return F.transform(factors, lambda f: F.struct(
        f["feature_name"].alias("feature_name"),
        F.element_at(labels, f["feature_name"]).alias("human_label"),
        f["value"].alias("value"), f["contribution"].alias("shap_contribution"),
        f["direction"].alias("direction"), f["magnitude"].alias("magnitude")))


# ---------------------------------------------------------------- reference SQL

TOP_FACTORS_SQL = """
WITH e AS (SELECT id, unnest(map_entries(CAST(json(shap_values) AS MAP(VARCHAR, DOUBLE)))) AS kv
           FROM delay_predictions WHERE shap_values IS NOT NULL),
f AS (SELECT id, kv.key AS feature_name, kv.value AS contribution,
             max(abs(kv.value)) OVER (PARTITION BY id) AS peak FROM e),
r AS (SELECT *, CASE WHEN contribution > 0 THEN 'risk' WHEN contribution < 0 THEN 'mitigating' END AS kind
      FROM f),
k AS (SELECT *, row_number() OVER (PARTITION BY id, kind ORDER BY abs(contribution) DESC,
                                   feature_name) AS position
      FROM r WHERE kind IS NOT NULL)
SELECT id AS prediction_id, kind, position, feature_name, contribution,
       CASE WHEN kind = 'risk' THEN 'increases_risk' ELSE 'decreases_risk' END AS direction,
       CASE WHEN abs(contribution) / peak >= 0.5 THEN 'high' WHEN abs(contribution) / peak >= 0.2
            THEN 'medium' ELSE 'low' END AS magnitude
FROM k WHERE position <= 3
"""

GLOBAL_IMPORTANCE_SQL = """
WITH e AS (SELECT unnest(map_entries(CAST(json(shap_values) AS MAP(VARCHAR, DOUBLE)))) AS kv
           FROM delay_predictions WHERE shap_values IS NOT NULL),
g AS (SELECT kv.key AS feature, avg(abs(kv.value)) AS mean_abs, count(kv.value) AS predictions
      FROM e GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY mean_abs DESC, feature) AS rank FROM g
"""
