"""Fixed domain values: the feature contract, class lists, buffers and seeds."""

from __future__ import annotations

# The 38 model inputs, in contract order. The last history feature
# (machine_avg_delay_minutes_90d) is derived later; the other 37 are stored.
FEATURES = [
    "planned_lead_time_hours", "release_lag_hours", "schedule_revision_count",
    "is_expedited", "priority_encoded", "quantity", "operation_count",
    "estimated_total_hours", "schedule_tightness_ratio", "product_complexity_score",
    "material_bom_complexity", "is_month_end", "is_quarter_end",
    "machine_utilization_at_release", "work_center_queue_depth_at_release",
    "machine_oee_30d", "machine_unplanned_downtime_hours_30d",
    "days_since_last_planned_maintenance", "maintenance_due_within_order_window",
    "changeover_required", "changeover_complexity_score", "operator_experience_months",
    "operator_skill_tier_encoded", "operator_concurrent_order_count",
    "hours_into_shift_at_start", "shift_type_encoded", "material_availability_at_release",
    "component_shortage_count", "product_delay_rate_90d", "machine_delay_rate_90d",
    "operator_delay_rate_90d", "product_x_machine_delay_rate_90d",
    "product_first_pass_yield_90d", "machine_setup_overrun_rate_90d",
    "shift_delay_rate_30d", "machine_avg_delay_minutes_90d",
    "planned_start_day_of_week", "planned_start_hour",
]
DERIVED_FEATURE = "machine_avg_delay_minutes_90d"
STORED_FEATURES = [f for f in FEATURES if f != DERIVED_FEATURE]

# Feature columns stored as 64-bit integers; the rest are doubles.
LONG_FEATURES = {
    "is_expedited", "priority_encoded", "quantity", "operation_count",
    "material_bom_complexity", "is_month_end", "is_quarter_end",
    "maintenance_due_within_order_window", "changeover_required",
    "operator_experience_months", "shift_type_encoded",
    "material_availability_at_release", "planned_start_hour",
}

TARGETS = ["is_delayed", "delay_minutes", "delay_category", "delay_root_cause"]
HISTORY_COLUMN_COUNT = 55

# History-window features and their cold-start seeds (the value used when a
# window holds too little history, and the fill of last resort).
HISTORY_SEEDS = {
    "product_delay_rate_90d": 0.343,
    "machine_delay_rate_90d": 0.347,
    "operator_delay_rate_90d": 0.354,
    "product_x_machine_delay_rate_90d": 0.342,
    "product_first_pass_yield_90d": 0.916,
    "machine_setup_overrun_rate_90d": 0.521,
    "shift_delay_rate_30d": 0.358,
    "machine_avg_delay_minutes_90d": 100.0,
}
RATE_FEATURES = [f for f in HISTORY_SEEDS if f != DERIVED_FEATURE]

# The six interaction features added before scaling.
INTERACTIONS = [
    "lag_as_pct_of_window", "tightness_x_queue", "log_experience_x_concurrent",
    "oee_x_maintenance_ratio", "util_x_queue", "util_x_tight",
]

# Preprocessing groups of the 44-column model matrix, in output order.
LOG_GROUP = [
    "planned_lead_time_hours", "release_lag_hours", "quantity", "estimated_total_hours",
    "machine_unplanned_downtime_hours_30d", "operator_experience_months",
    "machine_avg_delay_minutes_90d", "lag_as_pct_of_window",
]
SCALE_GROUP = [
    "schedule_tightness_ratio", "product_complexity_score", "machine_utilization_at_release",
    "machine_oee_30d", "days_since_last_planned_maintenance", "changeover_complexity_score",
    "hours_into_shift_at_start", "planned_start_hour", "product_delay_rate_90d",
    "machine_delay_rate_90d", "operator_delay_rate_90d", "product_x_machine_delay_rate_90d",
    "product_first_pass_yield_90d", "machine_setup_overrun_rate_90d", "shift_delay_rate_30d",
    "tightness_x_queue", "oee_x_maintenance_ratio", "util_x_queue", "util_x_tight",
]
PASSTHROUGH_GROUP = [
    # binary
    "schedule_revision_count", "is_expedited", "is_month_end", "is_quarter_end",
    "work_center_queue_depth_at_release", "maintenance_due_within_order_window",
    "changeover_required", "material_availability_at_release",
    # ordinal
    "priority_encoded", "operator_skill_tier_encoded", "shift_type_encoded",
    "planned_start_day_of_week",
    # count
    "operation_count", "material_bom_complexity", "component_shortage_count",
    # constant
    "operator_concurrent_order_count", "log_experience_x_concurrent",
]
MODEL_MATRIX = LOG_GROUP + SCALE_GROUP + PASSTHROUGH_GROUP

# Classes.
SEVERITIES = ["on_time", "minor_delay", "moderate_delay", "major_delay", "critical_delay"]
ROOT_CAUSES = [
    "machine_breakdown", "material_unavailability", "multiple_causes", "none",
    "planning_schedule_conflict", "quality_failure_rework", "setup_overrun",
]
ROOT_CAUSES_6 = [
    "equipment_process_failure", "material_unavailability", "multiple_causes", "none",
    "planning_schedule_conflict", "setup_overrun",
]
PRIORITIES = ["low", "normal", "high", "critical"]
SHIFTS = ["morning", "afternoon", "night"]
ORDER_STATUSES = ["pending", "in_progress", "completed", "delayed"]
ACTIVE_STATUSES = ["pending", "in_progress"]
FINISHED_STATUSES = ["completed", "delayed"]
RECOMMENDATION_CATEGORIES = ["schedule_change", "resource_reallocation", "maintenance",
                             "escalation", "other"]
URGENCIES = ["low", "medium", "high", "critical"]
RECOMMENDATION_TARGET_STATUSES = ["acknowledged", "actioned", "dismissed"]

# Fixed integer codes used by the models.
PRIORITY_CODES = {"low": 0, "normal": 1, "high": 2, "critical": 3}
SHIFT_CODES = {"morning": 0, "afternoon": 1, "night": 2}
SEVERITY_CODES = {s: i for i, s in enumerate(SEVERITIES)}
CAUSE_CODES = {c: i for i, c in enumerate(ROOT_CAUSES)}

# Values of optional fields that an incoming order leaves out.
ORDER_DEFAULTS = {
    "is_expedited": False, "release_lag_hours": 0.0, "schedule_revision_count": 0,
    "material_availability_at_release": True, "component_shortage_count": 0,
    "changeover_required": False, "changeover_complexity_score": 0.0,
}

# Planning buffer: planned window = estimate x buffer, by priority.
PRIORITY_BUFFER = {"critical": 1.15, "high": 1.50, "normal": 1.80, "low": 2.50}
DEFAULT_BUFFER = 1.80

# Severity upper bounds in whole minutes late (inclusive).
SEVERITY_BOUNDS = [(0, "on_time"), (60, "minor_delay"), (480, "moderate_delay"),
                   (1440, "major_delay")]

# Shift start hours.
SHIFT_START = {"morning": 6, "afternoon": 14, "night": 22}

# Decision thresholds (all compare with >=).
EVAL_THRESHOLD = 0.40
RISK_HIGH = 0.65
RISK_MEDIUM = 0.40
CONFIDENCE_HIGH = 0.65
CONFIDENCE_MEDIUM = 0.35
ALERT_THRESHOLD = 0.70

# Bin edges for calibration: the doubles i / 10 as produced by numpy.linspace.
CALIBRATION_EDGES = [0.0, 0.1, 0.2, 0.30000000000000004, 0.4, 0.5, 0.6000000000000001,
                     0.7000000000000001, 0.8, 0.9, 1.0]

# Fixed text of the assistant's fallback reply and of a failed request.
FALLBACK_PREFIX = "I wasn't able to retrieve the information needed to answer your question"
ERROR_MARKER = "__REQUEST_ERROR__"

# Product family by complexity score, used when deriving product masters.
FAMILY_BY_COMPLEXITY = {0.25: "Bracket", 0.55: "Housing", 0.85: "Gearbox"}


def human_label(feature: str) -> str:
    """Display label of a feature: underscores to spaces, first letter upper."""
    text = feature.replace("_", " ")
    return text[:1].upper() + text[1:]
