"""Test the early warning panel's shuffle counts and handling of edge-case rows."""

from tenurescope.plans.modeling.early_warning import early_warning_panel
from tests.support import (
    SCALED_DOWN_CONF,
    assert_matches_definition,
    calendar,
    configured,
    collect_sorted_rows,
    collect_stage_metrics,
    write_warehouse,
)

# Broadcast the date dimension, as happens at any scale, but not the tables that grow with the data.
SMALL_BROADCAST_CONF = SCALED_DOWN_CONF | {
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.shuffle.partitions": "8",
}


def table(columns, rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_shuffles_snapshots_three_times_histories_twice_and_no_duplicates(
    spark, tmp_path
):
    employee_ids = range(1000)
    snapshots = [(n, month, n % 200) for n in employee_ids for month in range(1, 7)]
    folder = write_warehouse(
        tmp_path,
        dim_date=calendar(2025, 1, 6),
        fact_employment=table(
            "employment_sk employee_id snapshot_date_id manager_id",
            [(key, *row) for key, row in enumerate(snapshots + [(0, 1, 0)] * 3000)],
        ),
        dim_promotion_history=table(
            "promotion_id employee_id effective_date",
            [(n, n, "2025-01-15") for n in employee_ids],
        ),
        dim_engagement_survey=table(
            "survey_id employee_id survey_date engagement_score",
            [(n, n, "2025-02-15", 3) for n in employee_ids],
        ),
    )
    with configured(spark, SMALL_BROADCAST_CONF):
        stages = collect_stage_metrics(
            spark, lambda: early_warning_panel(spark, folder)
        )
    shuffle_row_counts = [stage.shuffleWriteRecords() for stage in stages]
    assert (
        shuffle_row_counts.count(len(snapshots)) == 3
        and shuffle_row_counts.count(len(employee_ids)) == 2 + 2
    )
    assert max(shuffle_row_counts) == len(snapshots)


def test_handles_null_duplicate_and_late_rows(spark, tmp_path):
    snapshots = [
        (1, 1, 1, 9, 10, True),
        (2, 1, 1, 9, 2, None),
        (3, 1, 2, 9, 4, False),
        (4, 1, 5, 9, 8, True),
        (5, 1, 6, 9, 9, False),
        (6, 1, 7, 9, 9, True),
        (7, 2, 7, 9, None, False),
        (8, 3, 2, None, 1, False),
        (9, None, 2, 9, 1, False),
        (10, 2, None, 9, 1, True),
    ]
    promotions = [(1, "2025-01-05"), (1, "2025-01-22"), (1, None), (None, "2020-01-01")]
    surveys = [
        (1, 1, "2024-12-01", 1),
        (2, 1, "2025-01-10", 2),
        (3, 1, "2025-02-01", 5),
        (4, 1, "2025-02-01", 4.5),
        (5, 1, "2025-02-01", None),
        (6, 1, "2025-02-02", 1),
        (7, 1, None, 1),
        (8, None, "2025-01-01", 1),
    ]
    fact_columns = "employment_sk employee_id snapshot_date_id manager_id overtime_hours attrition_flag"
    tables = {
        "fact_employment": table(fact_columns, snapshots),
        "dim_promotion_history": table("employee_id effective_date", promotions),
        "dim_engagement_survey": table(
            "survey_id employee_id survey_date engagement_score", surveys
        ),
    }
    baseline_folder, duplicated_folder = (
        write_warehouse(
            tmp_path / str(copies),
            dim_date=calendar(2025, 1, 8),
            **{name: rows * copies for name, rows in tables.items()},
        )
        for copies in (1, 2)
    )
    panel_df = early_warning_panel(spark, duplicated_folder)
    assert_matches_definition(panel_df, "early_warning_panel", baseline_folder)
    assert collect_sorted_rows(panel_df.drop("employee_id", "snapshot_month")) == [
        (2, None, None, 2.0, 1, 0, False),
        (3, 10, 2.5, 3.0, 1, 0, True),
        (7, None, None, None, 1, 1, None),
        (8, None, None, 1.0, None, None, False),
    ]
