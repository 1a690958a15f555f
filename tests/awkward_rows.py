"""Edge-case rows for parsing, imputation and scoring.

All rows are synthetic, and much of their text is intentionally malformed.
"""

import json
import math
from itertools import count

from pitchcast.schema import FEATURES, TEXT_FEATURES
from tests.support import at, make_upload_lines, read_sample_rows

# In code point order. Ordering by UTF-16 units would swap the last two.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "B",
    "NA",
    "a",
    "a\n",
    "e\u0301",
    "x" * 5000,
    "\u00e9",
    "\uff5e",
    "\U0001f600",
]

EDGE_CASE_FILES = {
    1: ["prod_taken,age"],
    2: ["age,gender", "1,Male", "", "NA, NA"],
    3: [
        '"prod_taken",age,"occupation",customer_id,"a,""b""",opted_in,,Unnamed: 7',
        '1, 41 ,"Cook, ""head""",007,x,True,0,0',
        '1.0e0,"4e1","",1,,FALSE,1,1',
        "-0,.5,back\\slash,999999999999999999,3,true",
        "1,1d,a,1,1,false,3,3",
        "1,Infinity,a,1,1,false,4,4",
        "2,30,a,1,1,false,5,5",
        "1,30,a,1234567890123456789,1,false,6,6",
        "1,30,a, 1,1,false,7,7",
        '1,\u0663,"' + 'say ""hi"", ' * 3000 + '",1,1,false,8,8',
        "1,30,a,1,1,false,9,9,one too many",
        "1,30,a,1,1,false,9,9,",
    ],
    4: ["prod_taken,gender", "1,b", "1,a", "0,b", "0,a", ",", " "],
    5: ["prod_taken,gender", "1,b", "1,a", "0,b", "0,a", ",", " "],
    6: ["prod_taken,gender", "1,a", "1,b", "0,b", "0,a", ",", " "],
    7: ["prod_taken,gender", "1,b", "1,a", "0,b", "0,a", ",", " "],
    9: ["prod_taken, age,Gender", "1", "0", "0", "null"],
}

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \n{ }\t",
    "null",
    "7",
    '"text"',
    '[{"age": 30}]',
    '{"age": 30',
    '{"age": 30} trailing',
    '{"age": 30}{"age": 31}',
    '{"age": 30},{"age": 31}',
    '{"age": 30}]',
    "{'age': 30}",
    '{"age": 030}',
    '{"age": 3e1, "city_tier": " 2 ", "monthly_income": "2.5E4"}',
    '{"age": 1e999, "city_tier": "Infinity", "passport": "NaN", "own_car": true}',
    '{"age": null, "gender": null, "Age": 12, "nested": {"age": 12, "gender": "x"}}',
    '{"age": [30], "gender": 1, "occupation": ["Salaried"], "designation": false}',
    '{"g\\u0065nder": "M\\u0061le", "occupation": "\\ud83d\\ude00", "marital_status": ""}',
    '{"gender": "null", "occupation": "5", "": 1, "\\uff5e": 2, "\\ud83d\\ude00": 3}',
    json.dumps(dict.fromkeys(FEATURES)),
    json.dumps(dict.fromkeys(reversed(FEATURES))),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows plus the sample rows for each table that grows over time."""
    edge_case_rows = {
        "leads": _make_leads(),
        "uploads": _make_uploads(),
        "upload_lines": make_upload_lines(EDGE_CASE_FILES),
        "score_requests": _make_requests(),
        "request_messages": _make_messages(),
        "search_trials": _make_trials(),
        "trial_predictions": _make_predictions(),
        "run_logs": _make_run_logs(),
    }
    return {
        table: rows + read_sample_rows(table) for table, rows in edge_case_rows.items()
    }


def _make_leads() -> list[dict]:
    leads = [
        {},
        {"prod_taken": 1, "age": math.nan, "monthly_income": -1e12, "passport": -0.0},
    ]
    leads += [
        {"prod_taken": 0, **dict.fromkeys(TEXT_FEATURES, text)}
        for text in EDGE_CASE_TEXTS
    ]
    return [{"lead_id": lead_id, **lead} for lead_id, lead in zip(count(-3), leads)]


def _make_uploads() -> list[dict]:
    """Build uploads where 4 to 8 share a path: original, duplicate, reordered, reverted, empty."""
    day_by_upload_id = {4: 1, 5: 1, 6: 2, 7: 3, 8: 4}
    return [
        {
            "upload_id": upload_id,
            "file_path": (
                "raw/again.csv"
                if upload_id in day_by_upload_id
                else f"raw/{upload_id}.csv"
            ),
            "uploaded_at": at(day_by_upload_id.get(upload_id, 1)),
        }
        for upload_id in range(1, 11)
    ]


def _make_requests() -> list[dict]:
    ages = [18.0, 70.0, 17.5, 70.5, 30.5, math.nan, math.inf, -math.inf]
    overrides = [{}, {"passport": -0.0}, {"monthly_income": 5000.25}]
    overrides += [{"age": age} for age in ages] + [
        {"gender": text} for text in EDGE_CASE_TEXTS
    ]
    overrides += [
        {"requested_at": row["registered_at"]}
        for row in read_sample_rows("model_versions")
    ]
    requests = [
        {
            "request_id": i,
            "requested_at": at(20),
            "customer_id": i % 4 or None,
            **override,
        }
        for i, override in enumerate(overrides)
    ]
    return requests * 2


def _make_messages() -> list[dict]:
    messages = [
        {"message_id": i, "sent_at": at(1, i), "payload": payload}
        for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    return messages * 2


def _make_trials() -> list[dict]:
    forest = {"family": "RandomForest", "n_estimators": 100, "min_samples_split": 2}
    boosting = {"family": "GradientBoosting", "n_estimators": 100, "learning_rate": 0.1}
    return [
        {"trial_id": 1, "search_id": 1, **forest},
        {"trial_id": 2, "search_id": 1, **forest, "max_depth": 7},
        {"trial_id": 3, "search_id": 1, **boosting, "max_depth": 3},
        {"trial_id": 4, "search_id": 2, **boosting, "max_depth": 5},
        {"trial_id": 5, "search_id": 3, **forest, "max_depth": 8},
    ]


def _make_predictions() -> list[dict]:
    """Build predictions: trials 1 to 3 tie at 1/8 precision, 4 has no positives, 5 has no rows."""
    outcomes = dict.fromkeys((1, 2, 3), [(1, 1)] + [(0, 1)] * 7) | {4: [(0, 0)]}
    probabilities = [0.35, 0.0, 1.0, math.nan, None, 0.05, 0.95, 0.5]
    rows = [
        {
            "trial_id": trial_id,
            "holdout": holdout,
            "actual": actual,
            "predicted": predicted,
        }
        | {"probability": probability}
        for trial_id, pairs in outcomes.items()
        for holdout in ("fold0", "fold1", "fold2", "test")
        for (actual, predicted), probability in zip(pairs, probabilities)
    ]
    return [{"example_id": i, **row} for i, row in enumerate(rows)]


def _make_run_logs() -> list[dict]:
    entries = [
        ("ties", 2, 1, "0.5"),
        ("ties", 1, 1, "0.9"),
        ("ties", 1, 2, " .5 "),
        ("ties", 1, 2, "0.4"),
        ("ties", 1, 3, "nan"),
        ("ties", 3, 3, "1d"),
        ("Ties", 1, 1, "0"),
        ("Ties", 2, 1, None),
    ]
    metric = {"run_name": "run", "kind": "metric", "log_key": "f1_score"}
    return [
        {
            **metric,
            "experiment": name,
            "run_id": run_id,
            "logged_at": at(day),
            "log_value": value,
        }
        for name, run_id, day, value in entries
    ]
