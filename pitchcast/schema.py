"""Feature and label definitions, and input table schemas."""

LABEL = "prod_taken"
LEAD_KEY = ("lead_id",)

# The model inputs, in training order.
FEATURES = (
    "age",
    "type_of_contact",
    "city_tier",
    "duration_of_pitch",
    "occupation",
    "gender",
    "number_of_person_visiting",
    "number_of_followups",
    "product_pitched",
    "preferred_property_star",
    "marital_status",
    "number_of_trips",
    "passport",
    "pitch_satisfaction_score",
    "own_car",
    "number_of_children_visiting",
    "designation",
    "monthly_income",
)
TEXT_FEATURES = (
    "type_of_contact",
    "occupation",
    "gender",
    "product_pitched",
    "marital_status",
    "designation",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)

FOREST = "RandomForest"
BOOSTING = "GradientBoosting"

FEATURE_SCHEMA = ", ".join(
    f"{name} {'string' if name in TEXT_FEATURES else 'double'}" for name in FEATURES
)
HYPERPARAMETER_SCHEMA = "family string, n_estimators int, max_depth int, min_samples_split int, learning_rate double"
FITTED_TREES_SCHEMA = (
    "tree_no int, nodes array<struct<feature_index int, threshold double, left_child int, "
    "right_child int, leaf_value double, n_rows bigint>>"
)

TABLE_SCHEMAS = {
    "leads": f"lead_id bigint, unnamed_0 bigint, customer_id bigint, {LABEL} int, {FEATURE_SCHEMA}",
    "uploads": "upload_id bigint, file_path string, commit_message string, uploaded_at timestamp",
    "upload_lines": "upload_id bigint, line_no int, line_text string",
    "score_requests": (
        f"request_id bigint, requested_at timestamp, customer_id bigint, {FEATURE_SCHEMA}"
    ),
    "request_messages": "message_id bigint, sent_at timestamp, payload string",
    "form_fields": (
        "feature string, feature_no int, kind string, bounds array<double>, "
        "choices array<string>, default_value string"
    ),
    "model_versions": (
        "model_version bigint, family string, registered_at timestamp, base_score double, "
        "tree_weight double, feature_names array<string>, "
        "encoders array<struct<feature string, classes array<string>>>"
    ),
    "model_trees": (
        "model_version bigint, tree_no int, nodes array<struct<feature_index int, "
        "threshold double, left_child int, right_child int, leaf_value double>>"
    ),
    "search_trials": f"trial_id bigint, search_id bigint, {HYPERPARAMETER_SCHEMA}",
    "trial_predictions": (
        "trial_id bigint, example_id bigint, holdout string, actual int, predicted int, "
        "probability double"
    ),
    "run_logs": (
        "run_id bigint, experiment string, run_name string, kind string, log_key string, "
        "log_value string, logged_at timestamp"
    ),
}
