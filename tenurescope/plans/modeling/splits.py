"""Deterministic train/test splits, cross-validation folds and downsampling.

Every assignment uses a seeded hash of the row's keys, never its position, so results are
reproducible across runs, input partitionings and task retries.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurescope.functions.cases import first_match, translate
from tenurescope.operators.ranking import with_row_number
from tenurescope.operators.star import labelled_rows
from tenurescope.plans.modeling.features import ROW_KEY, training_rows
from tenurescope.settings import REPORT_DATE, SEED
from tenurescope.sources.scratch import materialize
from tenurescope.sources.warehouse import Warehouse

TEST_FRACTION = 0.2
# Row hashes are counted in 2^12 range buckets per label to locate the test set cutoff.
_RANGE_BITS = 12


@dataclass(frozen=True)
class StratifiedHoldout:
    """Holds out an exact fraction of each label's rows, taking the first rows in seeded hash order.

    Only each label's cutoff (its last test row) is stored, as (label, hash, row key). Assigning a
    row to a split is then a comparison that needs no sort or shuffle.
    """

    last_test_rows: list[list[int]]
    seed: int = SEED

    @classmethod
    def fit(
        cls, df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
    ) -> Self:
        """Find each label's test set cutoff, ranking only the hash bucket that contains it."""
        hashed_df = df.select("label", _seeded_row_hash(seed).alias("draw"), *ROW_KEY)
        bucketed_df = hashed_df.withColumn(
            "range", F.shiftright("draw", 64 - _RANGE_BITS)
        )
        label_window = Window.partitionBy("label")
        test_size = F.round(F.sum("count").over(label_window) * test_fraction).cast(
            "long"
        )
        preceding_count = F.sum("count").over(label_window.orderBy("range")) - F.col(
            "count"
        )
        cutoff_buckets = (
            bucketed_df.groupBy("label", "range")
            .count()
            .withColumn("wanted", test_size - preceding_count)
            .filter(F.col("wanted").between(1, F.col("count")))
        )
        # There is one cutoff bucket per label. Materialize its rows because ranking reads them twice.
        candidates = materialize(
            bucketed_df.join(F.broadcast(cutoff_buckets), ["label", "range"])
        )
        ranked = with_row_number(candidates, ["label"], ["draw", *ROW_KEY], "place")
        cutoff_rows = ranked.filter(F.col("place") == F.col("wanted")).select(
            hashed_df.columns
        )
        return cls(sorted(map(list, cutoff_rows.collect())), seed)

    def split_name(self) -> Column:
        """Return an expression that assigns each labelled row to `test` or `train`."""
        test_branches = [
            (
                (F.col("label") == label) & self._comes_up_to(cutoff_hash, cutoff_key),
                "test",
            )
            for label, cutoff_hash, *cutoff_key in self.last_test_rows
        ]
        return first_match(test_branches, "train")

    def _comes_up_to(self, cutoff_hash: int, cutoff_key: list[int]) -> Column:
        """Check `(hash, key) <= cutoff`. Keys are compared only on ties, as that builds an array."""
        row_hash = _seeded_row_hash(self.seed)
        key_within_cutoff = F.array(*ROW_KEY) <= F.lit(cutoff_key).cast("array<long>")
        return F.when(row_hash == cutoff_hash, key_within_cutoff).otherwise(
            row_hash < cutoff_hash
        )


def employee_fold(num_folds: int, seed: int = SEED) -> Column:
    """Assign a 1-based fold by employee, so no employee appears in both training and validation."""
    return (F.pmod(F.xxhash64(F.lit(seed), "employee_id"), F.lit(num_folds)) + 1).cast(
        "int"
    )


def count_labels(df: DataFrame) -> dict[int, int]:
    """Return the row count for each binary label, omitting labels with no rows."""
    return dict(df.groupBy("label").count().collect())


def downsample_by_label(
    df: DataFrame, max_rows: int, seed: int
) -> tuple[DataFrame, dict[int, int]]:
    """Cap each label at about `max_rows` rows and return the sample with its label counts."""
    label_counts = count_labels(df)
    if all(count <= max_rows for count in label_counts.values()):
        return df, label_counts
    sample_fraction = translate(
        F.col("label"),
        {label: max_rows / count for label, count in label_counts.items()},
    )
    sampled_df = df.filter(
        F.pmod(F.xxhash64(_seeded_row_hash(seed)), F.lit(2**40))
        < sample_fraction * 2**40
    )
    return sampled_df, count_labels(sampled_df)


def balanced_class_weight(label_counts: dict[int, int]) -> Column:
    """Return a class weight expression that gives each label in `label_counts` equal total weight."""
    weight_by_label = {
        label: sum(label_counts.values()) / (len(label_counts) * n)
        for label, n in label_counts.items()
    }
    return translate(F.col("label"), weight_by_label).cast("double")


def stratified_split(
    spark: SparkSession,
    folder: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Split the labelled extract into train and test sets stratified by label, with class weights.

    The split is by row, not by employee, so an employee's months may appear in both sets.
    `grouped_cross_validation` evaluates the model without this leakage.
    """
    extract = training_rows(Warehouse(spark, folder), report_date)
    labelled_df = materialize(labelled_rows(extract).select(*ROW_KEY, "label"))
    split_df = labelled_df.withColumn(
        "split_name", StratifiedHoldout.fit(labelled_df, test_share, seed).split_name()
    )
    weight = balanced_class_weight(
        count_labels(split_df.filter(F.col("split_name") == "train"))
    )
    return split_df.withColumn("class_weight", weight)


def _seeded_row_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *ROW_KEY)
