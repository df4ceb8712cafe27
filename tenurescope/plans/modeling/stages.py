"""MLlib pipeline stages for feature preprocessing, with save and load support."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.plans.modeling.features import PreprocessingState
from tenurescope.sources.table_set import TableSet


def feature_vector() -> Column:
    """Convert the `prepared` struct to an MLlib `features` vector, treating category codes as numeric."""
    return array_to_vector(F.array("prepared.*")).alias("features")


class FeaturePreparer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the category codes, overtime cap and median band position on rows of the extract."""

    def _fit(self, dataset: DataFrame) -> "FeaturePreparerModel":
        return FeaturePreparerModel(PreprocessingState.fit(dataset))


class FeaturePreparerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the `features` vector to rows of the extract, imputing missing columns with defaults.

    The category codes are saved as a table within the stage, so cardinality is not limited.
    """

    def __init__(self, preprocessing: PreprocessingState | None = None):
        super().__init__()
        self.preparation = preprocessing

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preparation.apply(dataset).select(
            *dataset.columns, feature_vector()
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the stage and its fitted preprocessing state."""
        return _FeaturePreparerWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a stage saved by `write`."""
        return _FeaturePreparerReader(cls)


class _FeaturePreparerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        tables = TableSet(self.sparkSession, f"{path}/data")
        self.instance.preparation.save(tables)
        tables.publish()


class _FeaturePreparerReader(DefaultParamsReader):
    def load(self, path: str) -> FeaturePreparerModel:
        stage = super().load(path)
        stage.preparation = PreprocessingState.load(
            TableSet(self.sparkSession, f"{path}/data")
        )
        return stage
