"""Spark SQL definitions of the six dashboard views, for use as persistent catalog views.

The queries mirror the DataFrame functions in `views` and use the same thresholds and factors.
"""

from datetime import date

from pyspark.sql import SparkSession

from tenurescope.functions import pay, tenure
from tenurescope.functions.risk import FLAG_LABELS, STANDARD_RULES, RiskRules
from tenurescope.operators.profiles import ASSIGNMENT_KEY
from tenurescope.plans.reporting.attrition import MIN_TEAM_SIZE
from tenurescope.sources import catalog
from tenurescope.sources.schema import WAREHOUSE_TABLES
from tenurescope.sources.table_set import CATALOG_METADATA_KEY, TableSet

_JOIN_DATE_SQL = "JOIN dim_date ON date_id = snapshot_date_id"
_JOIN_DEPARTMENT_SQL = "JOIN dim_department AS d ON d.department_id = f.department_id"
_JOIN_STORE_SQL = "JOIN dim_store AS s ON s.store_id = f.store_id"
_JOIN_EMPLOYEE_SQL = "JOIN dim_employee AS e ON e.employee_id = f.employee_id"
_EXITS_SOURCE_SQL = f"fact_employment AS f {_JOIN_EMPLOYEE_SQL} {_JOIN_DATE_SQL} {_JOIN_DEPARTMENT_SQL} {_JOIN_STORE_SQL} WHERE attrition_flag"
_LEFT = "count_if(attrition_flag)"
_REGRETTED = "count_if(regretted_attrition_flag)"


def publish_with_views(
    tables: TableSet, report_date: date, database: str | None = None
) -> None:
    """Publish the tables and view definitions, and register both in the catalog.

    `database` defaults to the one the folder was last published to.
    """
    tables.notes[CATALOG_METADATA_KEY] = {
        "database": database
        or tables.notes.get(CATALOG_METADATA_KEY, {}).get("database", "default"),
        "tables": [name for name in WAREHOUSE_TABLES if name in tables],
        "views": build_view_queries(report_date),
    }
    tables.publish()
    attach_warehouse(tables.spark, tables.folder)


def attach_warehouse(spark: SparkSession, folder: str) -> list[str]:
    """Register a deployed warehouse's tables and views in the catalog, and return their names.

    Definitions are read from `folder`. With a persistent metastore, this only needs to run once.
    """
    tables = TableSet(spark, folder)
    if not (metadata := tables.notes.get(CATALOG_METADATA_KEY)):
        raise LookupError(f"{folder} holds no deployed warehouse.")
    table_definitions = {name: tables.describe(name) for name in metadata["tables"]}
    catalog.register_tables_and_views(
        spark, metadata["database"], table_definitions, metadata["views"]
    )
    return [*table_definitions, *metadata["views"]]


def build_view_queries(
    report_date: date, rules: RiskRules = STANDARD_RULES
) -> dict[str, str]:
    """Return the SQL query for each dashboard view, keyed by view name."""
    annual_pay = (
        f"if(employment_type = 'Hourly', hourly_rate * {pay.PAID_HOURS_PER_YEAR}, "
        "monthly_salary * 12)"
    )
    factor_cases = [
        f"WHEN '{level}' THEN {factor}"
        for level, factor in pay.REPLACEMENT_FACTORS.items()
    ]
    cost_factor = f"CASE job_level {' '.join(factor_cases)} ELSE 1 END"
    *bands, last_band = (
        f"'{n}. {band}'" for n, band in enumerate(tenure.COHORT_BANDS, 1)
    )
    band_cases = [
        f"WHEN tenure_months < {limit} THEN {band}"
        for limit, band in zip(tenure.COHORT_LIMITS, bands)
    ]
    headcount = "count(employee_id)"
    team_size = "count(DISTINCT employee_id)"
    # Two views share this subquery, so a query that counts exits from both aggregates only once.
    exits_subquery = f"""(
        SELECT department_name, dept_tier, region, job_level, employment_type, fiscal_quarter,
               cal_year, count(*) AS exits, {_REGRETTED} AS regretted,
               count_if(NOT regretted_attrition_flag) AS non_regretted, sum({annual_pay}) AS pay,
               count({annual_pay}) AS paid, sum({annual_pay} * {cost_factor}) AS cost
        FROM {_EXITS_SOURCE_SQL} GROUP BY ALL)"""
    return {
        "vw_monthly_attrition_by_dept": f"""
            SELECT full_date AS snapshot_month, cal_year, cal_month, month_name, fiscal_quarter,
                   department_name, dept_tier, f.* EXCEPT (snapshot_date_id, department_id)
            FROM (
                SELECT snapshot_date_id, department_id, {headcount} AS headcount, {_LEFT} AS exits,
                       {_REGRETTED} AS regretted_exits,
                       {_ratio_sql(f"100 * {_LEFT}", headcount, 2)} AS attrition_rate_pct,
                       {_ratio_sql(f"100 * {_REGRETTED}", headcount, 2)} AS regretted_rate_pct
                FROM fact_employment GROUP BY ALL
            ) AS f {_JOIN_DATE_SQL} {_JOIN_DEPARTMENT_SQL}""",
        "vw_regretted_attrition": f"""
            SELECT department_name, dept_tier, region, job_level, fiscal_quarter, cal_year,
                   sum(exits) AS total_exits, sum(regretted) AS regretted_exits,
                   sum(non_regretted) AS non_regretted_exits,
                   {_ratio_sql("100 * sum(regretted)", "sum(exits)", 1)} AS regretted_pct
            FROM {exits_subquery} GROUP BY ALL""",
        "vw_cost_of_attrition": f"""
            SELECT job_level, employment_type, department_name, region, cal_year, fiscal_quarter,
                   sum(exits) AS total_exits,
                   {_ratio_sql("sum(pay)", "sum(paid)", 0)} AS avg_annual_salary,
                   double(round(sum(cost))) AS total_replacement_cost,
                   double({cost_factor}) AS replacement_cost_factor
            FROM {exits_subquery} GROUP BY ALL""",
        "vw_tenure_cohort": f"""
            SELECT CASE {" ".join(band_cases)} ELSE {last_band} END AS tenure_band,
                   department_name, job_level, count(*) AS total_exits,
                   {_REGRETTED} AS regretted_exits,
                   {_mean_sql("engagement_score", 2)} AS avg_engagement_at_exit,
                   {_mean_sql("performance_rating", 2)} AS avg_performance_at_exit,
                   {_mean_sql("overtime_hours", 1)} AS avg_overtime_at_exit
            FROM fact_employment AS f {_JOIN_EMPLOYEE_SQL} {_JOIN_DEPARTMENT_SQL}
            WHERE attrition_flag GROUP BY ALL""",
        "vw_manager_clustering": f"""
            SELECT t.manager_id, m.full_name AS manager_name, m.job_level AS manager_level,
                   t.* EXCEPT (manager_id)
            FROM (
                SELECT manager_id, department_name, region, {team_size} AS team_headcount,
                       {_LEFT} AS team_exits, {_REGRETTED} AS team_regretted_exits,
                       {_ratio_sql(f"100 * {_LEFT}", team_size, 1)} AS team_attrition_rate_pct,
                       {_mean_sql("engagement_score", 2)} AS avg_team_engagement
                FROM fact_employment AS f {_JOIN_DEPARTMENT_SQL} {_JOIN_STORE_SQL} GROUP BY ALL
            ) AS t JOIN dim_employee AS m ON m.employee_id = t.manager_id
            WHERE team_headcount >= {MIN_TEAM_SIZE}""",
        "vw_high_risk_employees": _watchlist_view_sql(report_date, rules),
    }


def _watchlist_view_sql(report_date: date, rules: RiskRules) -> str:
    """Build the query for the high-risk employees view.

    Distinct assignments join the employee and compensation tables on their bucket key, so
    snapshots are shuffled only by the assignment key.
    """
    conditions = [
        f"engagement_score < {rules.engagement_below}",
        f"overtime_hours > {rules.overtime_hours_above}",
        f"commute_distance_km > {rules.commute_km_above}",
        f"days_since_last_raise > {rules.days_without_raise_above}",
        f"pto_hours_used < {rules.pto_hours_below}",
        "tenure_months BETWEEN {} AND {}".format(*tenure.FIRST_YEAR_SPIKE),
        "tenure_months BETWEEN {} AND {}".format(*tenure.FOURTH_YEAR_SPIKE),
    ]
    flags = [
        f"if({condition}, 1, 0) AS {name}"
        for condition, name in zip(conditions, FLAG_LABELS)
    ]
    pay_above_band_min = "(coalesce(hourly_rate, monthly_salary * 12) - pay_band_min)"
    assignment_key = ", ".join(ASSIGNMENT_KEY)
    return f"""
        WITH snapshots AS (SELECT * FROM fact_employment WHERE is_active),
        posts AS (
            SELECT f.*, e.full_name, e.job_level, e.employment_type,
                   e.commute_distance_km, department_name, dept_tier, store_name, region,
                   m.full_name AS manager_name, pay_band_min, pay_band_max, effective_date
            FROM (SELECT DISTINCT {assignment_key} FROM snapshots) AS f {_JOIN_EMPLOYEE_SQL}
            JOIN dim_compensation AS c ON c.employee_id = f.employee_id AND is_current
            {_JOIN_DEPARTMENT_SQL} {_JOIN_STORE_SQL} JOIN dim_employee AS m ON m.employee_id = f.manager_id
        ),
        profiles AS (
            SELECT employee_id, full_name, job_level, employment_type,
                   {_cast_doubles_sql("commute_distance_km")}, department_name, dept_tier,
                   store_name, region, manager_name, tenure_months,
                   performance_rating, {_cast_doubles_sql("engagement_score", "overtime_hours")},
                   {_cast_doubles_sql("pto_hours_used", "pto_hours_available")},
                   {_ratio_sql(pay_above_band_min, "pay_band_max - pay_band_min", 2)} AS pay_band_position,
                   {_cast_doubles_sql("pay_band_min", "pay_band_max")}, effective_date AS last_raise_date,
                   datediff(DATE '{report_date:%Y-%m-%d}', effective_date) AS days_since_last_raise
            FROM snapshots JOIN posts USING ({assignment_key})
        ),
        flagged AS (SELECT *, {", ".join(flags)} FROM profiles),
        counted AS (SELECT *, {" + ".join(FLAG_LABELS)} AS risk_flag_count FROM flagged)
        SELECT *, CASE WHEN risk_flag_count >= {rules.high_from_flags} THEN 'High'
                       WHEN risk_flag_count >= {rules.medium_from_flags} THEN 'Medium'
                       ELSE 'Low' END AS risk_tier
        FROM counted"""


def _cast_doubles_sql(*names: str) -> str:
    return ", ".join(f"double({name}) AS {name}" for name in names)


def _ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return the SQL equivalent of `functions.exact.rounded_ratio`, cast to double."""
    truncated_quotient = (
        f"{numerator} * {10 ** (scale + 1)} DIV nullif({denominator}, 0)"
    )
    return f"double(round(({truncated_quotient}) * 0.{'0' * scale}1, {scale}))"


def _mean_sql(column: str, scale: int) -> str:
    return _ratio_sql(f"sum({column})", f"count({column})", scale)
