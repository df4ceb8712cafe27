"""Filters and dimension joins for the snapshot fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurescope.sources.warehouse import Warehouse


def filter_exits(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots for the month in which an employee left."""
    return snapshots.filter(F.col("attrition_flag"))


def filter_stayers(snapshots: DataFrame) -> DataFrame:
    """Return non-exit snapshots, excluding those with a null `attrition_flag`."""
    return snapshots.filter(~F.col("attrition_flag"))


def labelled_rows(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a known outcome, adding `label`: 1 for an exit, otherwise 0."""
    non_null_df = snapshots.filter(F.col("attrition_flag").isNotNull())
    return non_null_df.withColumn("label", F.col("attrition_flag").cast("int"))


def filter_active(snapshots: DataFrame) -> DataFrame:
    """Return snapshots of employees active on the snapshot date, including their exit month."""
    return snapshots.filter(F.col("is_active"))


def dimension(wh: Warehouse, role: str) -> DataFrame:
    """Return the dimension for a role, with its first column named after the fact's foreign key.

    The employee dimension omits the latest department, store and manager, because each snapshot
    has its own point-in-time values.
    """
    match role:
        case "month":
            column_mapping = {
                "date_id": "snapshot_date_id",
                "full_date": "snapshot_month",
            }
            return wh.calendar.withColumnsRenamed(column_mapping)
        case "department":
            return wh.departments
        case "store":
            return wh.stores
        case "employee":
            return wh.employees.drop("department_id", "store_id", "manager_id")
        case "manager":
            return wh.employees.select(
                F.col("employee_id").alias("manager_id"),
                F.col("full_name").alias("manager_name"),
                F.col("job_level").alias("manager_level"),
            )
    raise ValueError(f"The fact has no {role} dimension.")


def star_join(
    wh: Warehouse, df: DataFrame, *roles: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with the fact's foreign keys to the dimensions for the given roles."""
    for role in roles:
        dimension_df = dimension(wh, role)
        df = df.join(dimension_df, dimension_df.columns[0], how)
    return df
