import os
from pathlib import Path

import pytest
from pyspark.ml.feature import VectorAssembler

import tenurescope
from tenurescope.plans.modeling.features import FEATURE_COLUMNS
from tenurescope.plans.modeling.forest import ExitModel
from tenurescope.plans.modeling.training import attrition_model_run
from tenurescope.session import start_session
from tenurescope.sources.table_set import TableSet
from tests.messy import SMALL_FOREST, generate_messy_tables
from tests.support import get_sql_definitions, run_sql, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers import the package by name, as they do on a cluster.
    python_paths = [
        str(Path(tenurescope.__file__).parents[1]),
        os.environ.get("PYTHONPATH"),
    ]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone far from UTC, with daylight saving, exposes time-zone-dependent logic.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor to its sample warehouse path."""
    return lambda scale_factor: str(
        Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale_factor}"
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return the path to a small warehouse with many data quality issues."""
    return write_warehouse(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def messy_model(spark, messy, tmp_path_factory):
    """Return the path to a small model trained on the messy warehouse."""
    model_dir = str(tmp_path_factory.mktemp("messy_model"))
    attrition_model_run(spark, messy, model_dir, settings=SMALL_FOREST)
    return model_dir


@pytest.fixture(scope="session")
def messy_scores(spark, messy, messy_model):
    """Map each extract row's key to the probability `messy_model` predicts from SQL-prepared features."""
    forest = ExitModel.load(TableSet(spark, messy_model)).forest
    prepared_df = spark.createDataFrame(
        run_sql(messy, get_sql_definitions()["prepared_rows"])
    )
    features_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(prepared_df)
    return {
        (row[0], row[1]): row.probability[1]
        for row in forest.transform(features_df).collect()
    }


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a warehouse whose tables are all empty."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
