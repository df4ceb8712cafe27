"""Traverse reporting hierarchies of any depth, including dangling references and cycles.

Pointer jumping doubles the distance covered in each iteration, so a chain of depth d takes about
log2(d) iterations. Each iteration holds at most one row per employee: the transitive closure is
never built.

Each iteration is materialized as Parquet in the shared directory. A checkpoint would retain Spark's
size estimate, which every self-join squares, until query planning alone takes minutes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurescope.operators.joins import lookup_join, lookup_with_defaults
from tenurescope.operators.ranking import with_running_max
from tenurescope.sources.scratch import materialize


def resolve_reporting_lines(employees_df: DataFrame) -> DataFrame:
    """Return the `top_id`, `chain_status` and `chain_depth` of each employee's reporting chain.

    A chain is `rooted` if it ends at an employee without a manager, or `dangling` if it ends at one
    whose manager is unknown. Otherwise the employee is `in_loop` or `under_loop`; the chain then
    ends at the first cycle member, and `top_id` is the smallest id in the cycle.
    """
    edges_df = _build_manager_edges(employees_df.select("employee_id", "manager_id"))
    terminal_status = (
        F.when(F.isnotnull("loop_id"), "under_loop")
        .when(F.isnull("manager_id"), "rooted")
        .when(F.isnull("reach"), "dangling")
    )
    paths_df = materialize(
        edges_df.join(_find_cycle_members(edges_df), "employee_id", "left").select(
            "employee_id",
            terminal_status.alias("chain_status"),
            F.coalesce("loop_id", "reach", "employee_id").alias("reach"),
            terminal_status.isNull().cast("int").alias("chain_depth"),
        )
    )
    is_resolved = F.isnotnull("chain_status")
    resolved_df = paths_df.filter(is_resolved)
    pending_df = paths_df.filter(~is_resolved)
    while not pending_df.isEmpty():
        paths_df = materialize(
            _join_ancestor(pending_df, resolved_df.unionByName(pending_df)).select(
                "employee_id",
                "ahead.chain_status",
                "ahead.reach",
                (F.col("chain_depth") + F.col("ahead.chain_depth")).alias(
                    "chain_depth"
                ),
            )
        )
        resolved_df = resolved_df.unionByName(paths_df.filter(is_resolved))
        pending_df = paths_df.filter(~is_resolved)
    is_cycle_member = (F.col("chain_status") == "under_loop") & (
        F.col("chain_depth") == 0
    )
    status = F.when(is_cycle_member, "in_loop").otherwise(F.col("chain_status"))
    return resolved_df.withColumn("chain_status", status).withColumnRenamed(
        "reach", "top_id"
    )


def rollup_organisation_totals(
    employees_df: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum `sum_cols` over each manager's direct and indirect reports.

    Returns `employee_id`, `org_size`, `org_depth` and the sums for employees with at least one
    report. In a cycle, each employee is counted once and is excluded from their own totals.
    """
    nodes_df = employees_df.select("employee_id", "manager_id", *sum_cols)
    edges_df = _build_manager_edges(nodes_df.withColumn("org_size", F.lit(1)))
    sum_cols = ["org_size", *sum_cols]
    cycle_members_df = _find_cycle_members(edges_df)
    tree_totals_df = _rollup_tree_totals(
        edges_df.join(cycle_members_df, "employee_id", "anti"), sum_cols
    )
    cycle_totals_df = _rollup_cycle_totals(
        edges_df.join(cycle_members_df, "employee_id"), tree_totals_df, sum_cols
    )
    return tree_totals_df.join(cycle_members_df, "employee_id", "anti").unionByName(
        cycle_totals_df
    )


def _build_manager_edges(employees_df: DataFrame) -> DataFrame:
    """Add the ancestor pointer `reach`: the direct manager's id, or null if no such employee exists."""
    employee_ids_df = employees_df.select(F.col("employee_id").alias("reach"))
    return materialize(
        employees_df.join(
            employee_ids_df, F.col("manager_id") == F.col("reach"), "left"
        )
    )


def _join_ancestor(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add `ahead`, a struct of the `lookup_df` row that each row's `reach` points to."""
    ancestors_df = lookup_df.select(
        F.col("employee_id").alias("reach"), F.struct("*").alias("ahead")
    )
    return df.join(ancestors_df, "reach")


def _find_cycle_members(edges_df: DataFrame) -> DataFrame:
    """Return the employees in cycles, with each cycle's smallest id and their distance to it.

    Only employees that some row points to can be in a cycle, so each iteration prunes the rest.
    The search converges when an iteration prunes no rows and lowers no `loop_id`.
    """
    paths_df = edges_df.dropna(subset="reach").select(
        "employee_id",
        "reach",
        F.col("employee_id").alias("loop_id"),
        F.lit(0).alias("loop_steps"),
    )
    stride, prev_count = 1, None
    while True:
        ancestor_ids_df = paths_df.select(
            F.col("reach").alias("employee_id")
        ).distinct()
        has_smaller_id = F.col("ahead.loop_id") < F.col("loop_id")
        loop_steps = F.when(
            has_smaller_id, F.col("ahead.loop_steps") + stride
        ).otherwise(F.col("loop_steps"))
        paths_df = materialize(
            _join_ancestor(
                paths_df.join(ancestor_ids_df, "employee_id", "semi"), paths_df
            ).select(
                "employee_id",
                "ahead.reach",
                F.least("loop_id", "ahead.loop_id").alias("loop_id"),
                loop_steps.alias("loop_steps"),
                has_smaller_id.alias("changed"),
            )
        )
        row_count, changed_count = paths_df.agg(
            F.count("*"), F.count_if("changed")
        ).first()
        if row_count in (0, prev_count) and not changed_count:
            return paths_df.select("employee_id", "loop_id", "loop_steps")
        stride, prev_count = stride * 2, row_count


def _rollup_tree_totals(edges_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Compute the totals below each manager in an acyclic hierarchy.

    Managers start with the totals of their direct reports. Each iteration propagates the partial
    totals to the ancestor `stride` levels up, doubling the number of levels covered.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    direct_totals_df = (
        edges_df.dropna(subset="reach")
        .groupBy(F.col("reach").alias("employee_id"))
        .agg(*sum_exprs)
    )
    managers_df = direct_totals_df.join(
        edges_df.select("employee_id", "reach"), "employee_id", "left"
    )
    totals_df = materialize(managers_df.withColumn("org_depth", F.lit(1)))
    stride = 1
    while not (active_df := totals_df.dropna(subset="reach")).isEmpty():
        propagated_df = active_df.select(
            F.col("reach").alias("employee_id"),
            (F.col("org_depth") + stride).alias("org_depth"),
            *sum_cols,
        )
        pointers_df = active_df.select("employee_id", "reach")
        next_pointers_df = _join_ancestor(pointers_df, pointers_df).select(
            "employee_id", "ahead.reach"
        )
        totals_df = materialize(
            totals_df.drop("reach")
            .unionByName(propagated_df)
            .unionByName(next_pointers_df, allowMissingColumns=True)
            .groupBy("employee_id")
            .agg(
                *sum_exprs,
                F.max("org_depth").alias("org_depth"),
                F.max("reach").alias("reach"),
            )
        )
        stride *= 2
    return totals_df.drop("reach")


def _rollup_cycle_totals(
    members_df: DataFrame, tree_totals_df: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute each cycle member's totals over the other members and all of the cycle's subtrees."""
    subtree_cols = {name: f"{name}_below" for name in [*sum_cols, "org_depth"]}
    members_df = lookup_with_defaults(
        members_df,
        tree_totals_df.withColumnsRenamed(subtree_cols),
        "employee_id",
        dict.fromkeys(subtree_cols.values(), 0),
    )
    cycles_df = members_df.groupBy("loop_id").agg(
        F.count("*").alias("loop_length"),
        *[
            F.sum(F.col(name) + F.col(subtree_cols[name])).alias(f"{name}_in_all")
            for name in sum_cols
        ],
    )
    # `leaf_distance` is the distance from a member's deepest report to the cycle's smallest id.
    # Paths from upstream members (`behind`) pass through this member on the way to that id; paths
    # from downstream members (`onward`) must wrap around the cycle to reach this member.
    leaf_distance = F.col("org_depth_below") + F.col("loop_steps")
    members_df = with_running_max(
        members_df, [F.desc("loop_steps")], {"behind": leaf_distance}, ["loop_id"]
    )
    members_df = with_running_max(
        members_df, ["loop_steps"], {"onward": leaf_distance}, ["loop_id"]
    )
    wraparound_distance = F.when(
        F.col("loop_steps") > 0, F.col("ahead.onward") + F.col("loop_length")
    )
    return (
        _join_ancestor(
            lookup_join(members_df, cycles_df, "loop_id"),
            members_df.select("employee_id", "onward"),
        )
        .select(
            "employee_id",
            (F.greatest("behind", wraparound_distance) - F.col("loop_steps"))
            .cast("int")
            .alias("org_depth"),
            *[(F.col(f"{name}_in_all") - F.col(name)).alias(name) for name in sum_cols],
        )
        .filter(F.col("org_size") > 0)
    )
