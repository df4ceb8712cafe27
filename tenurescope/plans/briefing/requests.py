"""Batch processing of employee risk report requests.

Each employee is looked up and scored once, regardless of how many requests reference them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurescope.functions.cases import translate
from tenurescope.functions.exact import cast_decimals_to_double
from tenurescope.functions.narratives import rule_based_narrative
from tenurescope.functions.prompts import (
    EMPLOYEE_ACTIONS,
    employee_facts,
    employee_prompt,
)
from tenurescope.functions.requests import (
    ACTION_LABELS,
    request_status,
    requested_action,
    requested_employee_id,
)
from tenurescope.operators.joins import lookup_join
from tenurescope.operators.merging import filter_new_rows
from tenurescope.operators.profiles import (
    PROFILE_COLUMNS,
    get_latest_snapshots_with_pay,
    with_risk_profile,
)
from tenurescope.operators.pruning import prune_by_keys
from tenurescope.plans.briefing.answers import with_answers
from tenurescope.plans.briefing.exits import department_summaries, exit_digest_prompts
from tenurescope.plans.modeling.scoring import score_stored_snapshots
from tenurescope.plans.modeling.training import load_saved_model
from tenurescope.settings import REPORT_DATE
from tenurescope.sources.language_model import LanguageModel, Pacing
from tenurescope.sources.schema import SCHEMAS
from tenurescope.sources.scratch import materialize
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import Warehouse

REPORT_ANSWERS = "report_answers"
REPORT_NARRATIVES = "report_narratives"


def employee_lookup(
    spark: SparkSession,
    folder: str,
    requests_path: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the latest risk profile of each requested employee.

    Requests are read from the Parquet data at `requests_path` if given, else from `report_requests`.
    """
    wh = Warehouse(spark, folder)
    snapshots = get_requested_snapshots(wh, _read_requests(wh, requests_path))
    profiles = with_risk_profile(snapshots, report_date)
    return cast_decimals_to_double(
        profiles.select(*PROFILE_COLUMNS, "employment_sk", "snapshot_month")
    )


def report_request_batch(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    model_folder: str | None = None,
    requests_path: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Answer each request with the employee's tier, score and the prompt for the chosen action.

    A request with an invalid id, or for an employee with no risk profile, gets an error `status`
    instead. The job is idempotent: answers are appended to `report_answers` once per request, and
    a rerun returns the stored answers.
    """
    wh = Warehouse(spark, folder)
    tables = TableSet(spark, target)
    requests = unanswered = _read_requests(wh, requests_path)
    if REPORT_ANSWERS in tables:
        unanswered = filter_new_rows(
            requests, tables.read(REPORT_ANSWERS), ["request_id"]
        )
    profiles = _score_requested_profiles(wh, unanswered, model_folder, report_date)
    digests = exit_digest_prompts(spark, folder).withColumnRenamed(
        "prompt", "digest_prompt"
    )

    action = F.col("report_action")
    has_profile = F.isnotnull("employment_sk")
    individual_prompt = employee_prompt(action, employee_facts(action))
    answer_columns = {
        "employee_id": F.col("employee_id"),
        "risk_tier": F.col("risk_tier"),
        "report_action": action,
        "action_label": translate(action, ACTION_LABELS),
        "attrition_probability": F.col("attrition_probability"),
        "prompt": F.when(action == "exit", F.col("digest_prompt")).otherwise(
            individual_prompt
        ),
    }
    enriched_requests = lookup_join(unanswered, profiles, "employee_id", "left")
    answers = lookup_join(enriched_requests, digests, "department_name", "left").select(
        "request_id",
        request_status(has_profile).alias("status"),
        *[
            F.when(has_profile, value).alias(name)
            for name, value in answer_columns.items()
        ],
    )
    tables.append(REPORT_ANSWERS, answers)
    tables.publish()
    return tables.read(REPORT_ANSWERS).join(requests, "request_id", "semi")


def report_narratives(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    model_folder: str | None = None,
    requests_path: str | None = None,
    report_date: date = REPORT_DATE,
    language_model: LanguageModel | None = None,
    pacing: Pacing = Pacing(),
    answer_exit_requests: bool = False,
) -> DataFrame:
    """Generate the explanation, retention plan or summary for each valid request.

    `language_model` generates the text from the request's prompt. If there is no model, or the call
    fails (see `error`), the text falls back to a rule-based narrative built from the employee's
    risk flags. `writer` records which was used. With `answer_exit_requests`, an `exit` request gets
    the exit comment summary for the employee's department. Overwrites `report_narratives`.
    """
    wh = Warehouse(spark, folder)
    tables = TableSet(spark, target)
    action = F.col("report_action")
    join_keys = ["employee_id", "report_action"]
    supported_actions = ACTION_LABELS if answer_exit_requests else EMPLOYEE_ACTIONS
    requests = _read_requests(wh, requests_path).filter(action.isin(*supported_actions))
    profiles = _score_requested_profiles(wh, requests, model_folder, report_date)
    profile_actions = profiles.join(
        requests.select(join_keys).distinct(), "employee_id"
    )
    drafts = profile_actions.filter(action != "exit").select(
        *join_keys,
        employee_prompt(action, employee_facts(action)).alias("prompt"),
        rule_based_narrative(action).alias("draft"),
    )
    texts = with_answers(drafts, tables, language_model, pacing).select(
        *join_keys, "writer", F.coalesce("answer", "draft").alias("narrative"), "error"
    )
    if answer_exit_requests:
        summaries = department_summaries(wh, tables, language_model, pacing)
        digests = lookup_join(
            profile_actions.filter(action == "exit"), summaries, "department_name"
        )
        texts = texts.union(digests.select(*join_keys, "writer", "summary", "error"))
    answers = lookup_join(requests, texts, join_keys).select(
        "request_id", *texts.columns
    )
    narratives = tables.replace(REPORT_NARRATIVES, answers)
    tables.publish()
    return narratives


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add the parsed `employee_id` and `report_action` columns."""
    parsed_columns = {
        "employee_id": requested_employee_id(),
        "report_action": requested_action(),
    }
    return requests.distinct().withColumns(parsed_columns)


def get_requested_snapshots(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Return each requested employee's latest snapshot with pay. Small id sets prune the fact scan."""
    requested_ids = materialize(requests.select("employee_id").distinct())
    pruned_fact = prune_by_keys(wh.fact, requested_ids, "employee_id")
    return get_latest_snapshots_with_pay(
        wh, pruned_fact.join(requested_ids, "employee_id", "semi")
    )


def _score_requested_profiles(
    wh: Warehouse, requests: DataFrame, model_folder: str | None, report_date: date
) -> DataFrame:
    """Score the requested employees' profiles. The model is not loaded if there are none."""
    snapshots = materialize(get_requested_snapshots(wh, requests))
    if snapshots.isEmpty():
        unscored = snapshots.withColumn(
            "attrition_probability", F.lit(None).cast("double")
        )
        return with_risk_profile(unscored, report_date)
    return score_stored_snapshots(
        snapshots, load_saved_model(wh, model_folder, report_date), report_date
    )


def _read_requests(wh: Warehouse, path: str | None) -> DataFrame:
    reader = wh.spark.read.schema(SCHEMAS["report_requests"])
    return parse_requests(reader.parquet(path) if path else wh.requests)
