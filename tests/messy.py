"""Generate a small test warehouse with a high rate of data quality problems.

All names, comments and corrupted fields are synthetic. Values are sampled from short lists of
boundary values around the rules' thresholds, so ties, duplicates and edge cases are common.
Keys are skewed: one employee, manager and store each account for about a third of the rows.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tenurescope.plans.modeling.forest import ForestSettings
from tenurescope.sources.schema import DATE, BOOLEAN, TEXT, WAREHOUSE_TABLES
from tests.support import calendar

# For tests of model handling that do not depend on accuracy.
SMALL_FOREST = ForestSettings(trees=8, max_depth=4)

NAMES = [
    "Ada Quill",
    " Ada Quill ",
    'Bo "Buzz" Orr',
    "Zoë, Ångström",
    "100% %s",
    "#1\\",
    "",
]
COMMENTS = [
    "The pay never kept up.",
    'They said "soon",\r\nthen nothing.\nSee C:\\notes\\',
    "My manager was lovely 🙂",
    "a\rb",
    '"',
    "",
    " ",
    "\t\u00a0\u2003\n",
    "shift " * 3000,
]
# The last two values sort differently by code point and by UTF-16 code unit.
JOB_LEVELS = [
    "Frontline",
    "Team Lead",
    "Store Manager",
    "Regional",
    "Corporate",
    "frontline",
]
JOB_LEVELS += ["Frontline ", "None", "\uff21", "\U0001f642"]
EXIT_REASONS = ["Moved", "Involuntary - Conduct", "Cut (Involuntary)", "involuntary"]
SCORES = [1, 1.99, 2, 2.01, 2.49, 2.5, 2.99, 3, 3.19, 3.2, 5]
OVERTIME_HOURS = [0, 8.5, 15, 15.1, 15.1, 20, 300]
PTO_HOURS = [0, 7.9, 7.9, 8, 12]
TENURES = [-1, 0, 2, 3, 9, 10, 12, 14, 15, 24, 33, 34, 36, 47, 48, 50, 51, 999, 1000]
BOUNDARY_DATES = [
    "2025-03-31",
    "2025-04-01",
    "2025-06-30",
    "2025-07-01",
    "2025-07-02",
    "2025-08-15",
]
BOUNDARY_DATES += [
    "2025-09-01",
    "2025-10-31",
    "2025-11-01",
    "2025-12-31",
    "2026-01-01",
    "2026-01-02",
]
BOUNDARY_DATES += ["2026-02-01", "2026-03-31", "2026-04-01", "2026-05-20"]
EDGE_CASE_REFERENCES = [
    "0",
    "-0",
    "",
    " ",
    "7.0",
    "7\n",
    "\t7",
    "+-7",
    "٧",
    "9" * 25,
    "0" * 30 + "7",
    "-3",
]
MALFORMED_VALUES_BY_TYPE = {
    DATE: ["2025-02-30", "01/02/2025", "2025-1-2", "2025-01-02 ", "2025", "0000-01-01"],
    BOOLEAN: ["Y", "1", "t", " true", "TRUE", "fAlSe"],
}
MALFORMED_NUMBERS = [
    "7.0",
    "+7",
    "007",
    "7.5",
    "7.00",
    " 7",
    "7\n",
    "1e2",
    "1,5",
    "tbd",
    "9" * 20,
]


def generate_messy_tables(seed):
    """Return generated rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)

    def sample_nullable(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def sample_foreign_key(ids):
        return ids[0] if rng.random() < 1 / 3 else sample_nullable([*ids, 9999])

    def generate_rows(key_column, num_rows, row_factory):
        keys = sorted(rng.sample(range(1, 3 * num_rows), num_rows))
        rows = [{key_column: key, **row_factory()} for key in keys]
        return rng.sample(rows, num_rows)

    def add_duplicates(rows):
        return rng.sample(rows + rows[:20] + rows[:1] * 60, len(rows) + 80)

    def sample_timestamp():
        # Offset by whole days plus at most 1 microsecond, so many gaps are on or just past a limit.
        days = rng.choice([0, 1, 29, 30, 31, 60, 89])
        return datetime(2026, 1, 1, 23, 30) + timedelta(
            days, microseconds=rng.choice([0, 0, 1])
        )

    employee_ids = [*range(1, 60), -3, 0]
    store_ids = [1, 2, 3, 4, 5]
    department_ids = [1, 2, 3]
    rarely_true = [True] + [False] * 7
    mostly_true = [True, True, True, False]

    def make_employee():
        return {
            "full_name": sample_nullable(NAMES),
            "gender": sample_nullable("FMX"),
            "dob": sample_nullable([date(1950, 1, 1), date(2000, 2, 29)]),
            "hire_date": sample_nullable(BOUNDARY_DATES),
            "commute_distance_km": sample_nullable([0, 25, 25.1]),
            "job_level": sample_nullable(JOB_LEVELS),
            "employment_type": sample_nullable(
                ["Hourly", "Hourly", "Salaried", "hourly"]
            ),
            "department_id": sample_foreign_key(department_ids),
            "store_id": sample_foreign_key(store_ids),
            "manager_id": sample_foreign_key(employee_ids),
        }

    def make_validity_period():
        dates = {
            "effective_date": sample_nullable(BOUNDARY_DATES[: rng.choice([6, 16])]),
            "end_date": sample_nullable(BOUNDARY_DATES),
        }
        return {
            "employee_id": sample_foreign_key(employee_ids),
            **dates,
            "is_current": sample_nullable([True, False]),
        }

    def make_compensation():
        return make_validity_period() | {
            "pay_rate": sample_nullable([14.5, 15, 15.15, 17.25, 19, 55000.02, 75000]),
            "pay_band_min": sample_nullable([15, 15, 19, 55000]),
            "pay_band_max": sample_nullable([19, 19, 23, 75000]),
        }

    def make_survey():
        score_columns = WAREHOUSE_TABLES["dim_engagement_survey"].names[3:]
        scores = {name: sample_nullable(SCORES) for name in score_columns}
        return {
            "employee_id": sample_foreign_key(employee_ids),
            "survey_date": sample_nullable(BOUNDARY_DATES),
            **scores,
        }

    def make_exit_responses():
        responses = {
            "exit_reason_category": sample_nullable(EXIT_REASONS),
            "exit_interview_text": sample_nullable(COMMENTS),
        }
        return responses | {"would_rehire": sample_nullable("YNy")}

    def make_exit_interview():
        exit_fields = {
            "exit_date": sample_nullable(BOUNDARY_DATES[:10]),
            "regretted_exit": sample_nullable([True, False]),
        }
        return {
            "employee_id": sample_foreign_key(employee_ids),
            **exit_fields,
            **make_exit_responses(),
        }

    def make_measures():
        return {
            "overtime_hours": sample_nullable(OVERTIME_HOURS),
            "pto_hours_used": sample_nullable(PTO_HOURS),
            "performance_rating": sample_nullable([1, 3, 4, 5]),
            "attrition_flag": sample_nullable(rarely_true),
        }

    def make_snapshot():
        return make_measures() | {
            "employee_id": sample_foreign_key(employee_ids),
            "snapshot_date_id": sample_nullable([*range(1, 9), months[-1]["date_id"]]),
            "department_id": sample_foreign_key(department_ids),
            "store_id": sample_foreign_key(store_ids),
            "manager_id": sample_foreign_key(employee_ids[:12]),
            "monthly_salary": sample_nullable([None, 4583.33, 5416.67]),
            "hourly_rate": sample_nullable([None, 14.5, 15, 16, 17.25]),
            "pto_hours_available": sample_nullable([80]),
            "engagement_score": sample_nullable(SCORES),
            "tenure_months": sample_nullable(TENURES),
            "is_active": sample_nullable(mostly_true),
            "regretted_attrition_flag": sample_nullable([True, False]),
        }

    def make_feed_message():
        raise_payload = {
            "raise_factor": sample_nullable([1.03, 1.12, 1.0333, 0.9, 0, -1])
        }
        candidates = [("measures", make_measures())] * 3 + [
            ("raise", raise_payload),
            ("interview", make_exit_responses()),
        ]
        kind, payload = rng.choice(candidates)
        common_fields = {
            "employee_id": sample_foreign_key(employee_ids),
            "effective_date": sample_nullable(BOUNDARY_DATES[6:]),
        }
        return {
            "kind": kind,
            "received_at": sample_timestamp(),
            **common_fields,
            **payload,
        }

    def make_report_request():
        employee_ref = rng.choice(["{}", " {} ", "+{}", "00{}"]).format(
            sample_foreign_key(employee_ids)
        )
        actions = ["explain", "retention", "summary", "exit", "Exit", "summary ", ""]
        user_input = {
            "employee_ref": sample_nullable([employee_ref] * 20 + EDGE_CASE_REFERENCES),
            "action_name": sample_nullable(actions),
        }
        return {"requested_at": sample_timestamp(), **user_input}

    # Shuffle the date IDs, since they are not guaranteed to be in chronological order.
    date_ids = rng.sample(range(1, 8), 7)
    months = [
        {**month, "date_id": key} for month, key in zip(calendar(2025, 6, 7), date_ids)
    ]
    tables = {
        "dim_date": months,
        "dim_department": [
            {
                "department_id": key,
                "department_name": f"Dept, {key}",
                "dept_tier": "AB"[key % 2],
            }
            for key in [*department_ids, 4]
        ],
        "dim_store": [
            {
                "store_id": key,
                "store_name": sample_nullable(NAMES),
                "region": region,
                "store_format": sample_nullable("ab"),
            }
            for key, region in zip(
                store_ids, ["North", "north", "North ", None, "North"]
            )
        ],
        "dim_employee": [
            {"employee_id": key, **make_employee()} for key in employee_ids
        ],
        "dim_compensation": generate_rows("compensation_id", 240, make_compensation),
        "dim_promotion_history": generate_rows(
            "promotion_id", 90, lambda: make_validity_period() | {"job_level": "x"}
        ),
        "dim_engagement_survey": generate_rows("survey_id", 400, make_survey),
        "dim_exit_interview": generate_rows("exit_id", 120, make_exit_interview),
        "fact_employment": generate_rows("employment_sk", 900, make_snapshot),
        "hr_feed": add_duplicates(generate_rows("feed_id", 700, make_feed_message)),
        "report_requests": add_duplicates(
            generate_rows("request_id", 300, make_report_request)
        ),
    }
    tables["dim_employee"][0] |= {"department_id": 1, "store_id": 1}
    employee_upserts = [
        {"employee_id": rng.randint(40, 70), **make_employee()} for _ in range(20)
    ]
    incremental_rows = {
        "dim_employee": employee_upserts,
        "fact_employment": generate_rows("employment_sk", 300, make_snapshot),
    }
    return tables | {
        "csv_records": _build_corrupted_export(rng, tables, incremental_rows)
    }


def _build_corrupted_export(rng, tables, incremental_rows):
    records = []
    for name, schema in WAREHOUSE_TABLES.items():
        rows = (
            tables[name][:200] + tables[name][:2] * 3 + incremental_rows.get(name, [])
        )
        for file_index, header in enumerate(
            [",".join(schema.names), ",".join(schema.names).upper()]
        ):
            lines = [
                _build_corrupted_record(rng, row, schema) for row in rows[file_index::2]
            ]
            lines = [header, *lines, "", " ", "," * (len(schema) - 1), header]
            file_metadata = {"target_table": name, "file_name": f"{name}-{file_index}"}
            records += [
                file_metadata | {"line_no": n, "csv_text": line}
                for n, line in enumerate(lines, 1)
            ]
    return [
        {"record_id": record_id, **record}
        for record_id, record in enumerate(records, 1)
    ]


def _build_corrupted_record(rng, row, schema):
    fields = [
        (
            rng.choice(MALFORMED_VALUES_BY_TYPE.get(field.dataType, MALFORMED_NUMBERS))
            if field.dataType != TEXT and rng.random() < 0.02
            else row.get(field.name)
        )
        for field in schema
    ]
    fields = rng.choice(
        [fields] * 25 + [fields[:-1], [*fields, None], [None, *fields[1:]]]
    )
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
    ).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
