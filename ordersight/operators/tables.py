"""Table maintenance: master extraction, order facts, idempotent loads, validated intake and merges.

Loads are set operations: a batch is de-duplicated on its natural key, anti-joined
against the target and appended, so rerunning a load changes nothing. Change
batches fold per key with order-independent aggregates (the maximum over
(seq, value) pairs), which equals applying the changes one by one in seq order
and tolerates late and repeated arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.functions.columns import add_hours, priority_buffer, unique_uuid_pattern
from ordersight.operators.ordering import exact_percentiles

TODAY_SUFFIX = "-TODAY"


# ---------------------------------------------------------------- reading

def read_order_history(raw: DataFrame) -> DataFrame:
    """Parsed timestamps and a parse flag per stored row (repeats kept)."""
    from ordersight.functions.columns import parse_iso
    ps, ae = parse_iso("planned_start"), parse_iso("actual_end")
    return raw.select("order_id", ps.alias("planned_start_ts"), ae.alias("actual_end_ts"),
                      (ps.isNotNull() & ae.isNotNull()).alias("parse_ok"), "is_delayed",
                      "delay_minutes")


def quarantine(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined with reason) by whether planned_start and actual_end parse."""
    reason = F.concat_ws(", ", F.when(F.col("planned_start_ts").isNull(),
                                      F.lit("unparseable planned_start")),
                         F.when(F.col("actual_end_ts").isNull(), F.lit("unparseable actual_end")))
    bad = F.col("planned_start_ts").isNull() | F.col("actual_end_ts").isNull()
    return history.filter(~bad), history.filter(bad).withColumn("reason", reason)


# ---------------------------------------------------------------- masters

def _first_by_order(cols: list[str]) -> Column:
    return F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("order_id"))


def extract_products(history: DataFrame) -> DataFrame:
    """One product per key: first-seen attributes, median estimate (4 dp) and a family."""
    rows = history.filter(F.col("product_id").isNotNull())
    first = rows.groupBy("product_id").agg(
        _first_by_order(["product_complexity_score", "operation_count",
                         "material_bom_complexity"]).alias("f"))
    med = exact_percentiles(rows, ["product_id"], "estimated_total_hours", [0.5]) \
        .select("product_id", F.col("percentile").alias("_m"))
    family = F.coalesce(*[F.when(F.col("f.product_complexity_score") == v, F.lit(name))
                          for v, name in K.FAMILY_BY_COMPLEXITY.items()], F.lit("General"))
    return first.join(med, "product_id").select(
        "product_id", F.col("f.product_complexity_score").alias("complexity_score"),
        F.col("f.operation_count").cast("long").alias("operation_count"),
        F.col("f.material_bom_complexity").cast("long").alias("material_bom_complexity"),
        F.round("_m", 4).alias("standard_hours"), family.alias("product_family"))


def extract_machines(history: DataFrame, machines: DataFrame) -> DataFrame:
    rows = history.filter(F.col("machine_id").isNotNull())
    per = rows.groupBy("machine_id").agg(F.round(F.avg("machine_oee_30d"), 4).alias("oee_target"),
                                         F.count_distinct("order_id").alias("order_count"))
    types = machines.select(F.col("machine_code").alias("machine_id"), "machine_type") \
        .dropDuplicates(["machine_id"])
    out = per.join(types, "machine_id", "left")
    t = F.coalesce("machine_type", F.lit("GENERAL"))
    return out.select("machine_id", "oee_target", t.alias("machine_type"), t.alias("work_center"),
                      F.col("order_count").cast("long").alias("order_count"))


def extract_operators(history: DataFrame) -> DataFrame:
    rows = history.filter(F.col("operator_id").isNotNull())
    first = rows.groupBy("operator_id").agg(_first_by_order(
        ["operator_skill_tier_encoded", "operator_experience_months", "shift_type"]).alias("f"))
    part = F.split_part(F.col("operator_id"), F.lit("-"), F.lit(2))
    name = F.concat(F.lit("Operator "), F.when(F.col("operator_id").contains("-"), part)
                    .otherwise(F.col("operator_id")))
    return first.select("operator_id",
                        F.round("f.operator_skill_tier_encoded").cast("long").alias("skill_tier"),
                        F.col("f.operator_experience_months").cast("long")
                        .alias("experience_months"),
                        F.col("f.shift_type").alias("shift_type"), name.alias("name"))


# ---------------------------------------------------------------- order facts

def planned_end(start: Column, hours: Column, priority: Column) -> Column:
    return add_hours(start, hours * priority_buffer(priority))


def build_order_facts(history: DataFrame, products: DataFrame, machines: DataFrame,
                      operators: DataFrame) -> DataFrame:
    """History rows as operational orders, natural keys resolved to master ids."""
    rows = history.filter(F.col("planned_start_ts").isNotNull())
    p = products.select(F.col("sku").alias("_sku"), F.col("id").alias("_pid"))
    m = machines.select(F.col("machine_code").alias("_code"), F.col("id").alias("_mid"))
    o = operators.select(F.col("employee_id").alias("_emp"), F.col("id").alias("_oid"))
    j = (rows.join(p, rows["product_id"] == p["_sku"], "left")
         .join(m, rows["machine_id"] == m["_code"], "left")
         .join(o, rows["operator_id"] == o["_emp"], "left"))
    end = planned_end(F.col("planned_start_ts"), F.col("estimated_total_hours"), F.col("priority"))
    status = (F.when(F.col("actual_end_ts").isNull(), "pending")
              .when(F.col("actual_end_ts") <= F.col("_pe"), "completed").otherwise("delayed"))
    return j.withColumn("_pe", end).select(
        F.col("order_id").alias("order_number"), F.col("_pid").alias("product_id"),
        F.col("_mid").alias("machine_id"), F.col("_oid").alias("operator_id"),
        F.col("planned_start_ts").alias("planned_start"), F.col("_pe").alias("planned_end"),
        F.when(status == "pending", F.lit(None)).otherwise(F.col("planned_start_ts"))
        .alias("actual_start"), status.alias("status"))


def seed_orders(history: DataFrame) -> DataFrame:
    """Finished history rows in the operational layout, keyed by the history's natural keys."""
    rows = history.filter(F.col("planned_start_ts").isNotNull() & F.col("actual_end_ts").isNotNull())
    end = planned_end(F.col("planned_start_ts"), F.col("estimated_total_hours"), F.col("priority"))
    return rows.withColumn("_pe", end).select(
        F.col("order_id").alias("order_number"), F.col("product_id").alias("product_sku"),
        F.col("machine_id").alias("machine_code"), F.col("operator_id").alias("employee_id"),
        F.col("planned_start_ts").alias("planned_start"), F.col("_pe").alias("planned_end"),
        F.col("planned_start_ts").alias("actual_start"), F.col("actual_end_ts").alias("actual_end"),
        F.when(F.col("actual_end_ts") <= F.col("_pe"), "completed").otherwise("delayed")
        .alias("status"))


# ---------------------------------------------------------------- slices and loads

def _on_date(ts: Column, day) -> Column:
    """The same UTC time of day on another date."""
    micros_of_day = F.unix_micros(ts) - F.unix_micros(F.to_timestamp(F.to_date(ts)))
    return F.timestamp_micros(F.unix_micros(F.to_timestamp(F.lit(str(day)))) + micros_of_day)


def rebase_recent_orders(orders: DataFrame, day, today_only: bool = False,
                         count: int = 10) -> DataFrame:
    """Move the ``count`` latest orders to ``day`` (same time of day) and mark them."""
    order = [F.col("planned_start").desc(), F.col("order_number").desc()]
    top = orders.orderBy(*order).limit(count)
    new_start = _on_date(F.col("planned_start"), day)
    new_end = _on_date(F.col("planned_end"), day)
    new_end = F.when(new_end <= new_start, new_end + F.expr("INTERVAL 1 DAY")).otherwise(new_end)
    moved = top.select(F.concat(F.col("order_number"), F.lit(TODAY_SUFFIX)).alias("order_number"),
                       new_start.alias("planned_start"), new_end.alias("planned_end"),
                       F.lit(True).alias("rebased"))
    if today_only:
        return moved
    rest = orders.join(top.select("order_number"), "order_number", "left_anti").select(
        "order_number", "planned_start", "planned_end", F.lit(False).alias("rebased"))
    return rest.unionByName(moved)


def replace_slice(orders: DataFrame, day, count: int = 10) -> DataFrame:
    """Drop the old '-TODAY' slice and add a fresh one rebased from the remaining rows.

    Every column stays; the copies get ids of their own, derived from their order numbers.
    """
    kept = orders.filter(~F.col("order_number").endswith(TODAY_SUFFIX))
    fresh = rebase_recent_orders(kept, day, today_only=True, count=count)
    number = F.substring_index("order_number", TODAY_SUFFIX, 1).alias("_number")
    fresh = fresh.select(number, "order_number", "planned_start", "planned_end")
    rest = kept.drop("planned_start", "planned_end").withColumnRenamed("order_number", "_number")
    copies = rest.join(fresh, "_number").drop("_number")
    if "id" in kept.columns:
        parts = r"^(.{8})(.{4})(.{4})(.{4})(.{12})$"
        copies = copies.withColumn("id", F.regexp_replace(F.md5("order_number"), parts, "$1-$2-$3-$4-$5"))
    return kept.unionByName(copies)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(merged, inserted): existing keys win, new keys are appended; reruns insert nothing."""
    new_rows = batch.dropDuplicates([key]).join(target.select(key), key, "left_anti")
    merged = target.withColumn("origin", F.lit("existing")).unionByName(
        new_rows.withColumn("origin", F.lit("inserted")))
    return merged, new_rows


# ---------------------------------------------------------------- intake

def check_orders(orders: DataFrame) -> DataFrame:
    """Incoming orders with all columns, ``accepted`` and ``reasons``; accepted ones start pending.

    Optional fields that are missing or null get their defaults, and a missing priority is normal;
    a priority that is there but null is refused.
    """
    defaults = {c: F.coalesce(c, F.lit(v).cast(orders.schema[c].dataType)) if c in orders.columns else F.lit(v)
                for c, v in K.ORDER_DEFAULTS.items()}
    if "priority" not in orders.columns:
        defaults["priority"] = F.lit("normal")
    orders = orders.withColumns(defaults)
    rules = [("order_number", F.col("order_number").isNull() | (F.length("order_number") > 50)),
             ("quantity", F.coalesce(F.col("quantity") <= 0, F.lit(True))),
             ("estimated_total_hours", F.coalesce(F.col("estimated_total_hours") <= 0, F.lit(True))),
             ("planned_lead_time_hours",
              F.coalesce(F.col("planned_lead_time_hours") <= 0, F.lit(True))),
             ("priority", ~F.coalesce(F.col("priority").isin("normal", "high", "critical"),
                                      F.lit(False)))]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rules]))
    rows = orders.withColumn("reasons", reasons.cast("array<string>"))
    accepted = F.size("reasons") == 0
    return rows.withColumns({"accepted": accepted, "status": F.when(accepted, F.lit("pending"))})


def order_intake(orders: DataFrame) -> DataFrame:
    """The verdict on each incoming order; rejected ones carry reasons."""
    return check_orders(orders).select("order_number", "accepted", "reasons", "status")


def check_recommendations(recommendations: DataFrame, title_limit: int = 200) -> DataFrame:
    """Recommendations with all columns, ``accepted`` and ``reason``; refused ones stay as they came."""
    ok_category = F.coalesce(F.col("category").isin(*K.RECOMMENDATION_CATEGORIES), F.lit(False))
    ok_order = F.col("order_id").isNull() | F.col("order_id").rlike(unique_uuid_pattern())
    accepted = ok_category & ok_order
    urgency = F.when(F.col("urgency").isin(*K.URGENCIES), F.col("urgency")).otherwise("medium")
    reason = F.concat_ws(", ", F.when(~ok_category, F.lit("invalid category")),
                         F.when(~ok_order, F.lit("malformed order_id")))
    return recommendations.withColumns({
        "accepted": accepted, "reason": F.when(~accepted, reason),
        "title": F.when(accepted, F.substring("title", 1, title_limit)).otherwise(F.col("title")),
        "urgency": F.when(accepted, urgency).otherwise(F.col("urgency")),
        "status": F.when(accepted, F.lit("open")).otherwise(F.col("status"))})


def recommendation_intake(recommendations: DataFrame, title_limit: int = 200) -> DataFrame:
    """The verdict on each recommendation, and the stored values of the accepted ones."""
    checked = check_recommendations(recommendations, title_limit)
    stored = [F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("title", "urgency", "status")]
    return checked.select("id", "accepted", *stored, "reason")


# ---------------------------------------------------------------- change merges

def split_changes(changes: DataFrame, targets: DataFrame, entity: str,
                  valid: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected with reason) changes for one entity kind."""
    rows = changes.filter(F.col("entity") == entity).dropDuplicates(["change_id"])
    ids = targets.select(F.col("id").alias("entity_id")).withColumn("_known", F.lit(True))
    j = rows.join(ids, "entity_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    ok_status = F.coalesce(F.col("new_status").isin(*valid), F.lit(False))
    reason = F.when(~known, F.lit("unknown id")).when(~ok_status, F.lit("invalid status"))
    return (j.filter(known & ok_status).drop("_known"),
            j.filter(~(known & ok_status)).withColumn("reason", reason).drop("_known"))


def order_change_fold(accepted: DataFrame) -> DataFrame:
    """Per order: last status and last non-null notes by seq, and the latest request time."""
    return accepted.groupBy("entity_id").agg(
        F.max(F.struct("seq", "new_status")).alias("_status"),
        F.max(F.when(F.col("notes").isNotNull(), F.struct("seq", "notes"))).alias("_notes"),
        F.max("requested_at").alias("_requested"))


def apply_order_fold(orders: DataFrame, fold: DataFrame) -> DataFrame:
    """The order table with all its columns, the folded changes applied."""
    j = orders.join(fold.withColumnRenamed("entity_id", "id"), "id", "left")
    return j.withColumns({"status": F.coalesce("_status.new_status", "status"),
                          "notes": F.coalesce("_notes.notes", "notes"),
                          "updated_at": F.greatest("updated_at", "_requested")}).select(*orders.columns)


def order_status_merge(orders: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split_changes(changes, orders, "order", K.ORDER_STATUSES)
    return apply_order_fold(orders, order_change_fold(accepted)), rejected


def recommendation_status_merge(recommendations: DataFrame,
                                changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split_changes(changes, recommendations, "recommendation",
                                       K.RECOMMENDATION_TARGET_STATUSES)
    actor_ok = F.col("actioned_by").isNotNull() & (F.trim("actioned_by") != "")
    fold = accepted.groupBy("entity_id").agg(
        F.max(F.struct("seq", "new_status")).alias("_status"),
        F.max(F.when(actor_ok, F.struct("seq", "actioned_by"))).alias("_actor"),
        F.max(F.when(F.col("new_status") == "actioned", F.struct("seq", "requested_at")))
        .alias("_actioned"),
        F.max("requested_at").alias("_requested"))
    j = recommendations.join(fold.withColumnRenamed("entity_id", "id"), "id", "left")
    merged = j.withColumns({"status": F.coalesce("_status.new_status", "status"),
                            "actioned_by": F.coalesce("_actor.actioned_by", "actioned_by"),
                            "actioned_at": F.coalesce("_actioned.requested_at", "actioned_at"),
                            "updated_at": F.greatest("updated_at", "_requested")})
    return merged.select(*recommendations.columns), rejected


# ---------------------------------------------------------------- chat store

def append_messages(store: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Messages not yet in the store (by id); appending twice adds nothing."""
    new = batch.dropDuplicates(["id"])
    return new if store is None else new.join(store.select("id"), "id", "left_anti")


def session_table(messages: DataFrame) -> DataFrame:
    return messages.groupBy("session_token").agg(
        F.count_distinct("id").alias("message_count"), F.min("created_at").alias("created_at"),
        F.max("created_at").alias("updated_at"))


def upsert_sessions(sessions: DataFrame | None, messages: DataFrame) -> DataFrame:
    """Create missing sessions and advance each session's last-updated time."""
    fresh = session_table(messages)
    if sessions is None:
        return fresh
    both = sessions.unionByName(fresh)
    return both.groupBy("session_token").agg(F.sum("message_count").alias("message_count"),
                                             F.min("created_at").alias("created_at"),
                                             F.max("updated_at").alias("updated_at"))


def purge_sessions(messages: DataFrame, tokens: DataFrame) -> DataFrame:
    """Messages of sessions not listed in ``tokens`` (one column: session_token)."""
    return messages.join(tokens.select("session_token").distinct(), "session_token", "left_anti")


# ---------------------------------------------------------------- reference SQL

HISTORY_PARSED_CTE = r"""
H AS (SELECT *,
        CASE WHEN regexp_matches(planned_start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
             THEN try_cast(planned_start AS TIMESTAMP) END AS ps,
        CASE WHEN regexp_matches(actual_end, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
             THEN try_cast(actual_end AS TIMESTAMP) END AS ae
      FROM (SELECT DISTINCT * FROM order_history))
"""

EXTRACT_PRODUCTS_SQL = f"""
WITH {HISTORY_PARSED_CTE},
f AS (SELECT product_id, arg_min(product_complexity_score, order_id) AS complexity_score,
             arg_min(operation_count, order_id) AS operation_count,
             arg_min(material_bom_complexity, order_id) AS material_bom_complexity,
             round(quantile_cont(estimated_total_hours, 0.5), 4) AS standard_hours
      FROM H WHERE product_id IS NOT NULL GROUP BY 1)
SELECT *, CASE complexity_score WHEN 0.25 THEN 'Bracket' WHEN 0.55 THEN 'Housing'
                                WHEN 0.85 THEN 'Gearbox' ELSE 'General' END AS product_family
FROM f
"""

EXTRACT_MACHINES_SQL = f"""
WITH {HISTORY_PARSED_CTE}
SELECT h.machine_id, round(avg(h.machine_oee_30d), 4) AS oee_target,
       coalesce(any_value(m.machine_type), 'GENERAL') AS machine_type,
       coalesce(any_value(m.machine_type), 'GENERAL') AS work_center,
       count(DISTINCT h.order_id) AS order_count
FROM H h LEFT JOIN machines m ON m.machine_code = h.machine_id
WHERE h.machine_id IS NOT NULL GROUP BY h.machine_id
"""

EXTRACT_OPERATORS_SQL = f"""
WITH {HISTORY_PARSED_CTE}
SELECT operator_id, CAST(round(arg_min(operator_skill_tier_encoded, order_id)) AS BIGINT) AS skill_tier,
       arg_min(operator_experience_months, order_id) AS experience_months,
       arg_min(shift_type, order_id) AS shift_type,
       'Operator ' || CASE WHEN contains(operator_id, '-') THEN split_part(operator_id, '-', 2)
                           ELSE operator_id END AS name
FROM H WHERE operator_id IS NOT NULL GROUP BY operator_id
"""

BUILD_ORDER_FACTS_SQL = f"""
WITH {HISTORY_PARSED_CTE},
J AS (SELECT h.*, p.id AS pid, m.id AS mid, o.id AS oid,
             make_timestamp(epoch_us(h.ps) + CAST(floor(h.estimated_total_hours *
               CASE h.priority WHEN 'critical' THEN 1.15 WHEN 'high' THEN 1.5 WHEN 'normal' THEN 1.8
                               WHEN 'low' THEN 2.5 ELSE 1.8 END * 3600000000) AS BIGINT)) AS pe
      FROM H h LEFT JOIN products p ON p.sku = h.product_id
      LEFT JOIN machines m ON m.machine_code = h.machine_id
      LEFT JOIN operators o ON o.employee_id = h.operator_id
      WHERE h.ps IS NOT NULL)
SELECT order_id AS order_number, pid AS product_id, mid AS machine_id, oid AS operator_id,
       ps AS planned_start, pe AS planned_end,
       CASE WHEN ae IS NULL THEN NULL ELSE ps END AS actual_start,
       CASE WHEN ae IS NULL THEN 'pending' WHEN ae <= pe THEN 'completed' ELSE 'delayed' END AS status
FROM J
"""

ORDER_INTAKE_SQL = """
SELECT order_number,
       len(list_filter([CASE WHEN order_number IS NULL OR length(order_number) > 50 THEN 'order_number' END,
                        CASE WHEN coalesce(quantity <= 0, true) THEN 'quantity' END,
                        CASE WHEN coalesce(estimated_total_hours <= 0, true) THEN 'estimated_total_hours' END,
                        CASE WHEN coalesce(planned_lead_time_hours <= 0, true) THEN 'planned_lead_time_hours' END,
                        CASE WHEN coalesce(priority NOT IN ('normal', 'high', 'critical'), true) THEN 'priority' END],
                       lambda x: x IS NOT NULL)) = 0 AS accepted,
       list_filter([CASE WHEN order_number IS NULL OR length(order_number) > 50 THEN 'order_number' END,
                    CASE WHEN coalesce(quantity <= 0, true) THEN 'quantity' END,
                    CASE WHEN coalesce(estimated_total_hours <= 0, true) THEN 'estimated_total_hours' END,
                    CASE WHEN coalesce(planned_lead_time_hours <= 0, true) THEN 'planned_lead_time_hours' END,
                    CASE WHEN coalesce(priority NOT IN ('normal', 'high', 'critical'), true) THEN 'priority' END],
                   lambda x: x IS NOT NULL) AS reasons,
       CASE WHEN order_number IS NOT NULL AND length(order_number) <= 50 AND quantity > 0
                 AND estimated_total_hours > 0 AND planned_lead_time_hours > 0
                 AND priority IN ('normal', 'high', 'critical') THEN 'pending' END AS status
FROM production_orders
"""

RECOMMENDATION_INTAKE_SQL = r"""
WITH r AS (SELECT *, coalesce(category IN ('schedule_change', 'resource_reallocation', 'maintenance',
                                           'escalation', 'other'), false)
                     AND (order_id IS NULL OR regexp_matches(order_id,
                       '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$'))
                     AS ok
           FROM recommendations)
SELECT id, ok AS accepted, CASE WHEN ok THEN substring(title, 1, 200) END AS title,
       CASE WHEN ok THEN CASE WHEN urgency IN ('low', 'medium', 'high', 'critical') THEN urgency
                              ELSE 'medium' END END AS urgency,
       CASE WHEN ok THEN 'open' END AS status
FROM r
"""

ORDER_STATUS_MERGE_SQL = """
WITH c AS (SELECT DISTINCT * FROM status_changes WHERE entity = 'order'),
a AS (SELECT c.* FROM c JOIN production_orders o ON o.id = c.entity_id
      WHERE c.new_status IN ('pending', 'in_progress', 'completed', 'delayed')),
f AS (SELECT entity_id, arg_max(new_status, seq) AS st,
             arg_max(notes, seq) FILTER (WHERE notes IS NOT NULL) AS nt,
             max(requested_at) AS rq FROM a GROUP BY 1)
SELECT o.id, coalesce(f.st, o.status) AS status, coalesce(f.nt, o.notes) AS notes,
       CASE WHEN f.rq IS NOT NULL AND f.rq > o.updated_at THEN f.rq ELSE o.updated_at END AS updated_at
FROM production_orders o LEFT JOIN f ON f.entity_id = o.id
"""

RECOMMENDATION_STATUS_MERGE_SQL = """
WITH c AS (SELECT DISTINCT * FROM status_changes WHERE entity = 'recommendation'),
a AS (SELECT c.* FROM c JOIN recommendations r ON r.id = c.entity_id
      WHERE c.new_status IN ('acknowledged', 'actioned', 'dismissed')),
f AS (SELECT entity_id, arg_max(new_status, seq) AS st,
             arg_max(actioned_by, seq) FILTER (WHERE actioned_by IS NOT NULL AND trim(actioned_by) <> '') AS ab,
             arg_max(requested_at, seq) FILTER (WHERE new_status = 'actioned') AS aa,
             max(requested_at) AS rq FROM a GROUP BY 1)
SELECT r.id, coalesce(f.st, r.status) AS status, coalesce(f.ab, r.actioned_by) AS actioned_by,
       coalesce(f.aa, r.actioned_at) AS actioned_at,
       CASE WHEN f.rq IS NOT NULL AND f.rq > r.updated_at THEN f.rq ELSE r.updated_at END AS updated_at
FROM recommendations r LEFT JOIN f ON f.entity_id = r.id
"""

SESSION_PURGE_SQL = """
WITH t AS (SELECT session_token FROM chat_messages GROUP BY 1 ORDER BY count(*) DESC, session_token LIMIT 1)
SELECT id, session_token, role, created_at FROM chat_messages
WHERE session_token NOT IN (SELECT session_token FROM t)
"""

CHAT_MESSAGE_APPEND_SQL = """
SELECT session_token, count(DISTINCT id) AS message_count, min(created_at) AS created_at,
       max(created_at) AS updated_at
FROM chat_messages GROUP BY 1
"""

READ_ORDER_HISTORY_SQL = r"""
WITH p AS (SELECT order_id, is_delayed, delay_minutes,
             CASE WHEN regexp_matches(planned_start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                  THEN try_cast(planned_start AS TIMESTAMP) END AS planned_start_ts,
             CASE WHEN regexp_matches(actual_end, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                  THEN try_cast(actual_end AS TIMESTAMP) END AS actual_end_ts
           FROM order_history)
SELECT order_id, planned_start_ts, actual_end_ts,
       planned_start_ts IS NOT NULL AND actual_end_ts IS NOT NULL AS parse_ok, is_delayed, delay_minutes
FROM p
"""
