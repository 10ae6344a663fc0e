"""A hostile copy of the tables. All damage and all added rows are made up for the tests."""

import json
import math
import random
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.sources.schemas import TABLES

FILES_PER_TABLE = 3

NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
EDGE_SCORES = [
    0.0,
    -0.0,
    0.05,
    0.1,
    0.2,
    0.3,
    0.4,
    0.5,
    0.6,
    0.7,
    0.8,
    1.0,
    1.5,
    -1.0,
    *NULL_AND_NON_FINITE,
]
EDGE_STRINGS = [
    None,
    "",
    " ",
    "Unknown",
    "unknown",
    "it's",
    "a`b.c",
    "back\\slash",
    "${spark.app.name}",
    "～",
    "\U0001f3e0",
]
EDGE_DATES = [
    None,
    "",
    "2024-02-29",
    "2023-02-29",
    "2024-1-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "2021-11-15",
    "2023-04-15",
]
EDGE_TIMES = [
    datetime(2025, *parts, tzinfo=UTC)
    for parts in [(5, 31), (7, 1), (7, 1, 0, 0, 0, 1), (6, 1), (6, 2, 3)]
]

# For each column: the fraction of rows to overwrite, and the values to sample from.
CORRUPTION_RULES = {
    "loans": {
        "customer_id": (0.4, ["CUST00000002"] * 5 + [None]),
        "dataset": (0.02, ["archive"]),
        "origination_date": (0.1, EDGE_DATES),
        "income": (0.4, [50000.0] * 20 + [0.0, -0.0, 0.5, -3.0, *NULL_AND_NON_FINITE]),
        "debt_to_income_ratio": (0.1, [0.43, 0.15, *NULL_AND_NON_FINITE]),
        "loan_amount": (1.0, [1000.0, 1000.0, 5000.0, 20000.0, None]),
        "interest_rate": (1.0, [0.125] * 9 + [None]),
        "credit_score": (0.1, [620.0, *NULL_AND_NON_FINITE]),
        "employment_status": (0.2, EDGE_STRINGS),
        "housing_status": (1.0, ["Own", "Rent", None]),
        "product_type": (1.0, [None]),
        "default_flag": (0.05, [None, 2, -1]),
        "avg_payment_ratio": (0.1, [0.9, *NULL_AND_NON_FINITE]),
        "scheduled_payment_amount": (0.1, NULL_AND_NON_FINITE),
        "utilization_ratio": (1.0, NULL_AND_NON_FINITE),
    },
    "payments": {
        "loan_id": (0.3, ["LOAN00000003"]),
        "payment_amount": (0.1, [0.0, *NULL_AND_NON_FINITE]),
        "scheduled_payment_amount": (0.1, [0.0, -0.0, *NULL_AND_NON_FINITE]),
        "days_late": (0.1, [None, 0, 30, 60]),
    },
    "bureau_pulls": {
        "customer_id": (0.3, ["CUST00000002"]),
        "pulled_on": (0.3, [date(2025, 6, 30)]),
    },
    "applications": {
        "income": (0.1, NULL_AND_NON_FINITE),
        "purpose": (0.2, EDGE_STRINGS),
        "received_at": (0.1, EDGE_TIMES),
    },
    "validation_scores": {
        "default_probability": (0.5, [0.25] * 30 + EDGE_SCORES),
        "default_flag": (0.05, [None, 2]),
    },
    "prediction_log": {
        "default_probability": (0.2, EDGE_SCORES),
        "loan_id": (0.3, ["LOAN00000003"]),
        "scored_at": (0.1, EDGE_TIMES),
        "model_name": (0.05, ["constant", "only_defaults"]),
    },
}

VALID_APPLICATION = {
    "customer_id": "C1",
    "loan_amount": 1000.0,
    "interest_rate": 0.05,
    "term": 36,
    "income": 50000,
    "debt_to_income_ratio": 0.2,
    "employment_status": "Employed",
    "housing_status": "Own",
    "credit_score": 700,
    "purpose": "Medical",
}

EDGE_REQUEST_BODIES = [
    *(
        "",
        " ",
        "null",
        "[]",
        "[[]]",
        "[1]",
        "[null]",
        "{}",
        "[{}]",
        "[{}] x",
        "[{}][{}]",
        '"[{}]"',
        "[{'term': 1}]",
    ),
    json.dumps([VALID_APPLICATION, VALID_APPLICATION], indent=1),
    json.dumps([VALID_APPLICATION, 5]),
    json.dumps(
        [
            VALID_APPLICATION
            | {
                "term": "36.0",
                "income": "-12",
                "purpose": "",
                "total_credit_lines": None,
            }
        ]
    ),
    json.dumps(
        [
            VALID_APPLICATION
            | {
                "term": 36.5,
                "income": "1e3",
                "purpose": 7,
                "credit_score": True,
                "loan_amount": [1],
            }
        ]
    ),
    json.dumps(
        [VALID_APPLICATION | {"term": 5_000_000_000, "income": 1e-7, "Income": "x"}]
    ),
    json.dumps([VALID_APPLICATION]).replace("purpose", "\\u0070urpose"),
    json.dumps(
        [
            VALID_APPLICATION
            | {
                "term": "36\n",
                "income": " 5",
                "num_inquiries_12m": "",
                "customer_id": {"id": 1},
            }
        ]
    ),
]

EDGE_REPORT_BODIES = [
    *("[]", "7", "null", "{}", '{"timestamp": "2025-06-01T00:00:00"} trailing'),
    '{"timestamp": 5, "feature_drift": []}',
    '{"timestamp": "2025-07-01T00:00:00", "prediction_psi": 0.25, "current_prediction_stats": {"mean": 0}}',
    '{"timestamp": "2025-07-01T00:00:00", "prediction_psi": "n/a",'
    ' "current_prediction_stats": {"mean": 0.2, "p10": true},'
    ' "performance_metrics": {"auc": 0.6}, "feature_drift": {"a.b": {"drift_detected": true}, "A.B": 3, "c": null,'
    ' "d": {"drift_detected": 1, "std_diff": 1e-3}}}',
    '{"timestamp": "2025-07-01T00:00:00.000001", "performance_metrics": [1], "prediction_psi": 1}',
    '{"timestamp": "2025-05-31T00:00:00", "performance_metrics": null, "any_feature_drift_detected": "yes"}',
    '{"timestamp": "2025-02-30T00:00:00", "prediction_psi": 0.9}',
]

EDGE_CSV_FILES = {
    "loans_a.csv": 'purpose,"loan_id",income\r\n"a ""b"", c",L1,-1.50\n\n"open,L2,1\n"",L3,\nx,,1\nx,L4,1e3\nx,L5\n ',
    "loans_b.csv": "loan_id,origination_date,default_flag\nL1,2024-02-29,1\nL2,2023-02-29,7\nL3,,1.0\nL4,,,\n",
    "loans_c.csv": "\nloan_id\nL1",
    "Loans_d.csv": "loan_id\nL1",
    "predictions_a.csv": "timestamp,default_probability,loan_id\n2025-03-09 02:30:00,.5\n2025-04-01T10:00:00.5,1,L1\n,",
    "predictions_b.csv": 'loan_id,model_name\nL1,m\nL2,"open',
    "predictions_c.csv": "loan_id\nL1\nL2,extra",
    "predictions_d.csv": "timestamp\n2025-04-31 00:00:00\n2025-04-01 24:00:00\n2025-04-01\n2025-04-01 10:00:00Z",
}

EXTRA_ROWS = {
    "batch_requests": [
        (10_000 + index, EDGE_TIMES[0], body)
        for index, body in enumerate(EDGE_REQUEST_BODIES)
    ],
    "drift_reports": [
        (10_000 + index, 9_000, "made_up.json", body)
        for index, body in enumerate(EDGE_REPORT_BODIES)
    ],
    "csv_files": list(EDGE_CSV_FILES.items()),
    "validation_scores": [
        *(
            (f"LOAN0000000{index}", "only_defaults", index / 10, 1)
            for index in range(1, 8)
        ),
        *(
            (f"LOAN0000000{index}", "no_defaults", index / 10, 0)
            for index in range(1, 4)
        ),
        *(
            (f"LOAN000000{index}", "constant", 0.5, index % 2)
            for index in range(10, 40)
        ),
    ],
    "model_terms": [
        (900, "portfolio", "employment_status", "it's", 0.4, 0.1),
        (901, "portfolio", "income", None, 1e-6, 5.0),
    ],
    "scorecard_points": [
        (900, "absent", "missing", None, None, None, 5),
        (901, "num_payments", "curve", None, None, None, 5),
        (902, "income", "range", None, None, None, 1),
        (903, "employment_status", "category", None, None, "back\\slash", 2),
        (904, "max_days_late", "range", 0.0, 30.0, None, 3),
    ],
}

TABLES_WITH_DUPLICATES = (
    "payments",
    "applications",
    "batch_requests",
    "prediction_log",
)


def write_edge_case_tables(source_dir, target_dir):
    """Write each table as multiple Parquet files, adding hot keys, edge values, duplicates and malformed documents."""
    rng = random.Random(7)
    for name, columns in TABLES.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = source_table.to_pylist()
        if name in TABLES_WITH_DUPLICATES:
            rows = list({next(iter(row.values())): row for row in rows}.values())
        for column, (fraction, values) in CORRUPTION_RULES.get(name, {}).items():
            for row in rng.sample(rows, round(fraction * len(rows))):
                row[column] = rng.choice(values)
        rows += [
            dict(zip(columns, values, strict=True))
            for values in EXTRA_ROWS.get(name, [])
        ]
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=10) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[part::FILES_PER_TABLE], source_table.schema),
                table_dir / f"{part}.parquet",
            )
