"""Test that bitmap-based manager reports update incrementally without rescanning the fact table."""

from unittest import mock

from tenurescope.plans.reporting import teams
from tenurescope.plans.reporting.attrition import manager_hotspots
from tenurescope.plans.reporting.views import vw_manager_clustering
from tenurescope.plans.upkeep.month_close import snapshot_month_close
from tenurescope.sources.table_set import TableSet
from tenurescope.sources.warehouse import NUM_MONTH_PARTITIONS, Warehouse
from tests.messy import generate_messy_tables
from tests.support import collect_sorted_rows, collect_tuples, write_warehouse


def test_incremental_reports_scan_only_new_and_rewritten_partitions(spark, tmp_path):
    def refresh_and_get_scanned_partitions():
        with mock.patch.object(
            TableSet, "_scan", autospec=True, side_effect=original_scan
        ) as scan_spy:
            hotspots_df = teams.incremental_manager_hotspots(
                spark, warehouse_dir, warehouse_dir
            )
            clusters_df = teams.incremental_manager_clustering(
                spark, warehouse_dir, warehouse_dir
            )
        assert collect_tuples(hotspots_df) == collect_tuples(
            manager_hotspots(spark, warehouse_dir)
        )
        assert collect_sorted_rows(clusters_df) == collect_sorted_rows(
            vw_manager_clustering(spark, warehouse_dir)
        )
        scanned_paths = [
            path for call in scan_spy.call_args_list for path in call.args[2]
        ]
        return [
            {
                int(path.rpartition("=")[2])
                for path in scanned_paths
                if table_name in path and path[-1].isdigit()
            }
            for table_name in (teams.FACT_TABLE, teams.TEAM_MONTHS)
        ]

    source_tables = generate_messy_tables(seed=1)
    original_scan = TableSet._scan
    allowed_date_ids = {
        None,
        *(month["date_id"] for month in source_tables["dim_date"]),
    }
    snapshots = [
        row
        for row in source_tables[teams.FACT_TABLE]
        if row.get("snapshot_date_id") in allowed_date_ids
    ]
    warehouse_dir = write_warehouse(
        tmp_path, **source_tables | {teams.FACT_TABLE: snapshots}
    )
    span = Warehouse(spark, warehouse_dir).span
    teams.incremental_manager_hotspots(spark, warehouse_dir, warehouse_dir)
    snapshot_month_close(spark, warehouse_dir, warehouse_dir)
    new_partitions = {(span.highest_id + n) % NUM_MONTH_PARTITIONS for n in (1, 2, 3)}
    assert refresh_and_get_scanned_partitions() == [new_partitions, new_partitions]
    assert refresh_and_get_scanned_partitions() == [set(), set()]

    tables = TableSet(spark, warehouse_dir)
    partition = span.last_month_id % NUM_MONTH_PARTITIONS
    filtered_df = tables.read_parts(teams.FACT_TABLE, [str(partition)]).filter(
        "employee_id % 2 = 0"
    )
    tables.replace_parts(teams.FACT_TABLE, filtered_df, [str(partition)])
    tables.publish()
    assert refresh_and_get_scanned_partitions()[0] == {partition}
