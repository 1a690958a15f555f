"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries define each job's expected output and are written for clarity, not scalability.
"""

from collections.abc import Iterable

from pitchcast.functions.cells import MISSING_MARKERS
from pitchcast.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

# Detect NaN via a string cast: DuckDB may evaluate direct NaN predicates against Parquet
# statistics, which exclude NaN.
IS_NAN = "@::VARCHAR LIKE '%nan'"
NAN_TO_NULL = f"if({IS_NAN}, NULL, @)"


def render_per_name(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` for each name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def render_per_feature(
    numeric_template: str, text_template: str, separator: str = ", "
) -> str:
    """Like ``render_per_name`` over all features, with separate numeric and text templates."""
    fragments = [
        (text_template if name in TEXT_FEATURES else numeric_template).replace(
            "@", name
        )
        for name in FEATURES
    ]
    return separator.join(fragments)


def is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def to_number(expr: str) -> str:
    return f"CASE WHEN {is_decimal(expr)} THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def format_fixed_point(expr: str, decimals: int) -> str:
    """Build SQL that formats ``expr`` to ``decimals`` places, rounding half to even."""
    scaled = f"round(({expr}) * 1e{decimals}, {12 - decimals})"
    return f"printf('%.{decimals}f', round_even({scaled}, 0) / 1e{decimals})"


def confusion_counts(actual: str, predicted: str) -> str:
    return f"""
        count(*) FILTER ({actual} = 1 AND {predicted} = 1) AS tp,
        count(*) FILTER ({actual} = 0 AND {predicted} = 1) AS fp,
        count(*) FILTER ({actual} = 1 AND {predicted} = 0) AS fn,
        count(*) FILTER ({actual} = 0 AND {predicted} = 0) AS tn"""


def unpivot_features(table: str, key_column: str) -> str:
    """Build a query that unpivots ``table`` to (id, feature, number, text); NaN becomes null."""
    return render_per_feature(
        f"SELECT {key_column} AS id, '@' AS feature, {NAN_TO_NULL} AS number, NULL AS text FROM {table}",
        f"SELECT {key_column}, '@', NULL, @ FROM {table}",
        " UNION ALL ",
    )


F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
CLASS_METRICS = f"""
    {safe_divide("tp", "tp + fp")} AS precision_score,
    {safe_divide("tp", "tp + fn")} AS recall_score,
    {F1} AS f1_score"""
EVALUATION_METRICS = (
    f"{safe_divide('tp + tn', 'tp + fp + fn + tn')} AS accuracy, {CLASS_METRICS}"
)
LATEST_MODEL_VERSION = "(SELECT max(model_version) FROM model_versions)"
VERDICT = "['unlikely to purchase', 'likely to purchase'][prediction + 1] AS verdict"

# Validation failure reason for the ``number`` or ``text`` of a row joined to its form field.
VIOLATION_REASON = """
    CASE WHEN number < bounds[1] THEN 'below'
         WHEN number > bounds[2] THEN 'above'
         WHEN kind = 'whole' AND number <> floor(number) THEN 'fraction'
         WHEN kind = 'text' AND NOT list_contains(choices, text) THEN 'unlisted' END"""

# Parse uploads into ``headers``, ``cells`` and ``records`` with a validation status.
UPLOADS_CTES = f"""
split_lines AS (
    SELECT upload_id, line_no, line_text, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) AS parts
    FROM upload_lines
),
headers AS (SELECT upload_id, parts AS names FROM split_lines WHERE line_no = 0),
raw_cells AS (
    SELECT upload_id, line_no, len(parts) > len(names) AS is_overlong,
           unnest(range(len(names))) AS column_no, unnest(names) AS column_name,
           unnest(parts[:len(names)]) AS raw_cell
    FROM split_lines JOIN headers USING (upload_id)
    WHERE line_no > 0 AND line_text <> ''
),
cells AS (
    SELECT *, CASE WHEN raw_cell NOT IN ({render_per_name("'@'", MISSING_MARKERS)}) THEN raw_cell END AS cell,
           {to_number("raw_cell")} AS number
    FROM raw_cells
),
records AS (
    SELECT upload_id, line_no,
        CASE WHEN bool_or(is_overlong) THEN 'too_many_cells'
             WHEN bool_or(cell IS NOT NULL AND CASE
                 WHEN column_name IN ({render_per_name("'@'", NUMERIC_FEATURES)}) THEN number IS NULL
                 WHEN column_name = 'prod_taken' THEN coalesce(number, -1) NOT IN (0, 1)
                 WHEN column_name = 'customer_id' THEN NOT regexp_full_match(cell, '[0-9]{{1,18}}')
             END) THEN 'bad_value'
             ELSE 'ok' END AS status,
        TRY_CAST(max(cell) FILTER (column_name = 'customer_id') AS BIGINT) AS customer_id,
        TRY_CAST(max(number) FILTER (column_name = 'prod_taken') AS INT) AS prod_taken,
        {render_per_feature(
            "max(number) FILTER (column_name = '@') AS @",
            "max(cell) FILTER (column_name = '@') AS @",
        )}
    FROM cells GROUP BY upload_id, line_no
),
sound AS (FROM records WHERE status = 'ok')"""

LATEST_UPLOADS_CTE = """
latest_uploads AS (
    FROM uploads WHERE upload_id IN (SELECT upload_id FROM upload_lines)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1
)"""

ENCODER_CLASSES_CTE = """
classes AS (SELECT model_version, unnest(encoders, max_depth := 2) FROM model_versions)"""


def defaulted(table: str, key_column: str) -> str:
    """Build the ``inputs`` CTE: ``table`` unpivoted, with form defaults and violation reasons."""
    return f"""
given AS ({unpivot_features(table, key_column)}),
inputs AS (
    SELECT *, {VIOLATION_REASON} AS reason FROM (
        SELECT id, form_fields.*, number IS NULL AND text IS NULL AS is_default,
               CASE WHEN kind <> 'text' THEN coalesce(number, default_value::DOUBLE) END AS number,
               CASE WHEN kind = 'text' THEN coalesce(text, default_value) END AS text
        FROM given JOIN form_fields USING (feature)
    )
)"""


def build_encoding_ctes(
    version_filter: str = f"model_version = {LATEST_MODEL_VERSION}",
    inputs: str = "inputs",
) -> str:
    """Build the ``coded`` CTE: ``inputs`` label-encoded for each matching model version."""
    return f"""{ENCODER_CLASSES_CTE},
coded AS (
    SELECT inputs.*, versions.model_version, classes,
           list_position(feature_names, inputs.feature) - 1 AS feature_index,
           coalesce(number, list_position(classes, text) - 1, 0) AS input_value,
           kind = 'text' AND NOT list_contains(classes, text) AS is_unseen
    FROM {inputs} AS inputs
    JOIN (
        SELECT *, unnest([{render_per_name("'@'", FEATURES)}]) AS feature FROM model_versions WHERE {version_filter}
    ) versions USING (feature)
    LEFT JOIN classes USING (model_version, feature)
)"""


def scored(
    version_filter: str = f"model_version = {LATEST_MODEL_VERSION}",
    inputs: str = "inputs",
) -> str:
    """Build the ``leaves`` (per id, version and tree) and ``scores`` (per id and version) CTEs.

    The enclosing query must use ``WITH RECURSIVE``.
    """
    return f"""{build_encoding_ctes(version_filter, inputs)},
vectors AS (
    SELECT id, model_version,
           list(input_value ORDER BY feature_index) FILTER (feature_index >= 0) AS vector,
           coalesce(list(feature ORDER BY feature_no) FILTER (is_unseen), []) AS unseen
    FROM coded GROUP BY id, model_version
),
tree_nodes AS (
    SELECT model_version, tree_no, unnest(range(len(nodes))) AS node, unnest(nodes, max_depth := 2)
    FROM model_trees
),
paths AS (
    SELECT id, vector, model_version, tree_no, 0 AS node, NULL::DOUBLE AS leaf_value
    FROM vectors JOIN model_trees USING (model_version)
    UNION ALL
    SELECT id, vector, model_version, tree_no,
           if(vector[feature_index + 1] <= threshold, left_child, right_child),
           tree_nodes.leaf_value
    FROM paths JOIN tree_nodes USING (model_version, tree_no, node)
),
leaves AS (SELECT id, model_version, tree_no, leaf_value FROM paths WHERE node IS NULL),
scores AS (
    SELECT id, model_version, family, unseen, base_score + tree_weight * total AS score,
           if(family = 'RandomForest', score, 1 / (1 + exp(-score))) AS probability,
           (probability > 0.5)::INT AS prediction
    FROM (SELECT id, model_version, sum(leaf_value) AS total FROM leaves GROUP BY ALL)
    JOIN vectors USING (id, model_version) JOIN model_versions USING (model_version)
)"""


# Deduplicated ``requests`` with their violations, and the ``valid`` subset.
REQUESTS_CTES = f"""
distinct_requests AS (SELECT DISTINCT * FROM score_requests),
{defaulted("distinct_requests", "request_id")},
requests AS (
    SELECT id, request_id, {to_utc("requested_at")} AS requested_at, customer_id,
           max(text) FILTER (feature = 'product_pitched') AS product_pitched,
           coalesce(list(feature ORDER BY feature_no) FILTER (reason IS NOT NULL), []) AS violations
    FROM distinct_requests JOIN inputs ON id = request_id GROUP BY ALL
),
valid AS (FROM requests WHERE violations = [])"""

LABELLED_LEADS_CTES = f"""
labelled AS (SELECT lead_id AS id, * FROM leads WHERE prod_taken IS NOT NULL),
{defaulted("labelled", "lead_id")}"""

IS_LATEST_PER_CUSTOMER = """
row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1"""

# Deduplicated ``messages``, those with JSON object payloads (``objects``), and their feature
# fields (``members``).
MESSAGES_CTES = f"""
messages AS (SELECT DISTINCT * FROM request_messages),
objects AS MATERIALIZED (
    FROM messages WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
),
members AS (
    SELECT message_id, sent_at, feature,
           coalesce(json_type(payload, '$.' || feature), 'NULL') AS json_kind,
           json_extract_string(payload, '$.' || feature) AS content,
           {to_number("content")} AS number,
           CASE WHEN json_kind = 'VARCHAR' THEN content END AS text
    FROM (SELECT *, unnest([{render_per_name("'@'", FEATURES)}]) AS feature FROM objects)
)"""


def fitted(table: str) -> str:
    """Build CTEs for a table's ``medians``, ``encoders`` (with modes) and ``majority`` label."""
    return f"""
observed AS ({unpivot_features(table, "NULL")}),
medians AS (SELECT feature, median(number) AS median FROM observed GROUP BY feature),
encoders AS (
    SELECT feature, text AS class_value, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY feature ORDER BY text) - 1)::INT AS code,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, text) = 1 AS is_mode
    FROM observed WHERE text IS NOT NULL GROUP BY feature, text
),
majority AS (SELECT coalesce(avg(prod_taken) > 0.5, false)::INT FROM {table})"""


HOLDOUT_COUNTS_CTE = f"""
counts AS (
    SELECT trial_id, holdout, {confusion_counts("actual", "predicted")} FROM trial_predictions GROUP BY ALL
)"""
