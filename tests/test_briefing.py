"""Test report cards, prompts, responses and digests against expected text built in Python."""

import io
import json
import re
import urllib.error
import uuid
from dataclasses import dataclass
from pathlib import Path

import pytest
from tenurescope.functions.risk import FLAG_LABELS
from tenurescope.plans.briefing import employees, requests
from tests.support import get_sql_definitions, run_sql, collect_tuples, write_warehouse

PROFILE_FIELDS = (
    "full_name job_level department_name region tenure_months engagement_score performance_rating "
    "overtime_hours commute_distance_km pay_band_position days_since_last_raise pto_hours_used "
    "risk_tier"
).split()
EXCLUDED_FIELDS_BY_ACTION = {
    "explain": {"region"},
    "summary": {"pto_hours_used"},
    "retention": {"region", "pto_hours_used", "commute_distance_km"},
}
ACTION_LABELS = {
    "explain": "Prediction Explanation",
    "retention": "Retention Action Plan",
    "summary": "Risk Profile Summary",
    "exit": "Exit Interview Summary",
}


@dataclass(frozen=True)
class FakeModel:
    """Fake language model that records each call as a file and fails on a given phrase."""

    calls: str
    fails_on: str = "\0"
    failure: type[Exception] = TimeoutError
    reply: str | None = None
    name: str = "pretend"

    def complete(self, prompt):
        Path(self.calls, uuid.uuid4().hex).touch()
        if self.fails_on in prompt:
            raise self.failure("no answer")
        return self.reply or f"answer to: {prompt}"


def run_sql_definition(folder, name):
    return run_sql(folder, get_sql_definitions()[name]).to_pylist()


def format_expected_facts(profile, action):
    def format_field(name):
        value = profile[name]
        if isinstance(value, float):
            return f"{value:.{2 if name in ('engagement_score', 'pay_band_position') else 1}f}"
        return (value or 0) if name == "days_since_last_raise" else value

    return "\n".join(
        f"{name}: {format_field(name)}"
        for name in PROFILE_FIELDS
        if name not in EXCLUDED_FIELDS_BY_ACTION[action]
    )


@pytest.fixture(scope="module")
def profiles(messy, messy_scores):
    """Return each employee's latest profile with its batch score, keyed by employee ID."""
    rows = run_sql_definition(messy, "latest_profiles")
    for row in rows:
        row["chance"] = messy_scores[row["employment_sk"], row["compensation_id"]]
    return {row["employee_id"]: row for row in rows}


@pytest.fixture(scope="module")
def prompts(spark, messy, messy_model):
    """Return prompts keyed by employee ID and action."""
    rows = collect_tuples(employees.employee_prompts(spark, messy, messy_model))
    return {row[:2]: row[-1] for row in rows}


def test_report_cards(spark, messy, messy_model, profiles):
    cards = employees.report_cards(spark, messy, messy_model).collect()
    assert sorted(card.employee_id for card in cards) == sorted(profiles)
    for card in cards:
        profile = profiles[card.employee_id]
        band_position = profile["pay_band_position"]
        assert card.asDict() == {
            name: profile[name] for name in card.__fields__[:8]
        } | {
            "band_position_text": (
                "N/A" if band_position is None else f"{round(band_position * 100)}%"
            ),
            "flag_labels": ", ".join(
                label for flag, label in FLAG_LABELS.items() if profile[flag]
            ),
            "attrition_probability": profile["chance"],
            "probability_text": f"{profile['chance']:.0%}",
        }


def test_employee_prompts_include_action_specific_facts(
    spark, messy, messy_model, profiles
):
    rows = collect_tuples(employees.employee_prompts(spark, messy, messy_model))
    assert sorted(row[:2] for row in rows) == sorted(
        (e, a) for e in profiles for a in EXCLUDED_FIELDS_BY_ACTION
    )
    instructions = {
        "explain": "3-4 sentences",
        "retention": "3-5 numbered",
        "summary": "4-6 sentences",
    }
    for employee_id, action, facts, probability, prompt in rows:
        assert facts == format_expected_facts(profiles[employee_id], action)
        assert probability == profiles[employee_id]["chance"]
        assert facts in prompt and instructions[action] in prompt
        assert (f" {probability:.0%}\n" in prompt) == (action != "retention")


def test_rule_based_narratives_match_requested_format(
    spark, messy, messy_model, profiles
):
    narratives = collect_tuples(
        requests.report_narratives(spark, messy, model_folder=messy_model)
    )
    valid_request_ids = [
        request["request_id"]
        for request in run_sql_definition(messy, "understood_requests")
        if request["employee_id"] in profiles and request["report_action"] != "exit"
    ]
    assert sorted(row[0] for row in narratives) == sorted(valid_request_ids)
    for _, employee_id, action, writer, text, error in narratives:
        assert (writer, error) == ("rules", None)
        if action == "retention":
            assert "".join(line[0] for line in text.splitlines()) in (
                "123",
                "1234",
                "12345",
            )
        else:
            sentence_count = len(re.findall(r"\.(?: |$)", text))
            assert sentence_count in ((3, 4) if action == "explain" else (4, 5, 6))
            assert ("overtime reached" in text) == profiles[employee_id][
                "flag_high_overtime"
            ]


def test_requests_return_error_rows_without_training_data(spark, tmp_path):
    request_rows = [{"request_id": 1, "employee_ref": "7"}, {"request_id": 2}]
    folder = write_warehouse(tmp_path, report_requests=request_rows)
    responses_df = requests.report_request_batch(spark, folder).select(
        "request_id", "status"
    )
    assert sorted(collect_tuples(responses_df)) == [(1, "not_found"), (2, "no_id")]
    assert requests.report_narratives(spark, folder).isEmpty()


def write_warehouse_with_comments(folder, comments):
    """Write a warehouse with the given synthetic exit comments, keyed by department ID."""
    comment_rows = [
        (department_id, text)
        for department_id, texts in comments.items()
        for text in texts
    ]
    return write_warehouse(
        folder,
        dim_department=[
            {"department_id": key, "department_name": f"D{key}"} for key in comments
        ],
        dim_employee=[{"employee_id": key, "department_id": key} for key in comments],
        dim_exit_interview=[
            {"exit_id": key, "employee_id": department_id, "exit_interview_text": text}
            for key, (department_id, text) in enumerate(comment_rows)
        ],
    )
