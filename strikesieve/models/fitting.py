"""Training, persistence and scoring of Spark ML linear models."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.sources.filesystem import Folder
from strikesieve.sources.stored import VersionLog
from strikesieve.sources.warehouse import Warehouse

_CATEGORY_HASH_BUCKETS = 1024
# Features are clipped to this magnitude so that a single bad value can't dominate a model.
_FEATURE_LIMIT = 30


@dataclass(frozen=True)
class FeatureSpec:
    """Model inputs: numeric SQL expressions (`numbers`; null and NaN become 0) and string columns (`categories`)."""

    numbers: Mapping[str, str]
    categories: Sequence[str] = ()

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the `features` column. The transform is stateless, so each vector depends only on its own row."""
        clipped_exprs = (
            f"least(greatest(coalesce(nanvl(double({expr}), 0), 0), -{_FEATURE_LIMIT}), {_FEATURE_LIMIT})"
            for expr in self.numbers.values()
        )
        numeric_vector = array_to_vector(F.expr(f"array({', '.join(clipped_exprs)})"))
        if not self.categories:
            return df.withColumn("features", numeric_vector)
        hasher = FeatureHasher(
            inputCols=list(self.categories),
            outputCol="_categories",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        )
        sized_vector = numeric_vector.alias(
            "_numbers", metadata={"ml_attr": {"num_attrs": len(self.numbers)}}
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", "_categories"], outputCol="features"
        )
        return assembler.transform(hasher.transform(df.select("*", sized_vector)))


class _StoredModel:
    """A versioned model. Each training run writes a new directory, committed as current only once fully saved."""

    def __init__(self, warehouse: Warehouse, name: str, features: FeatureSpec):
        self.features = features
        self._folder = Folder(warehouse.spark, warehouse.path("models", name))
        self._versions = VersionLog(self._folder)
        self._inputs = [*features.numbers.values(), *features.categories]

    def _training_rows(
        self, df: DataFrame, label_column: str, placeholder_labels: str
    ) -> DataFrame:
        """Vectorize the training data, adding near-zero-weight placeholders so empty or single-class data can be fit."""
        labelled_df = df.withColumns(
            {"_label": F.col(label_column).cast("double"), "_weight": F.lit(1.0)}
        )
        placeholders_df = df.sparkSession.sql(
            f"SELECT explode(array({placeholder_labels})) AS _label, 1e-6 AS _weight"
        )
        return self.features.vectorize(
            labelled_df.unionByName(placeholders_df, allowMissingColumns=True)
        )

    def _store(self, model: LogisticRegressionModel | LinearRegressionModel) -> None:
        latest_version, _ = self._versions.latest()
        dir_name = f"fit={latest_version + 1}-{uuid.uuid4().hex[:12]}"
        model.save(f"{self._folder.path}/{dir_name}")
        self._versions.commit(
            latest_version, {"folder": dir_name, "inputs": self._inputs}
        )

    def _stored_path(self) -> str:
        _, metadata = self._versions.latest()
        if not metadata:
            raise FileNotFoundError(f"no model has been trained at {self._folder.path}")
        if metadata["inputs"] != self._inputs:
            raise ValueError(
                f"the model at {self._folder.path} was trained on other features"
            )
        return f"{self._folder.path}/{metadata['folder']}"


class StoredClassifier(_StoredModel):
    """Logistic regression for a boolean label."""

    def train(self, df: DataFrame, label_column: str = "label") -> None:
        estimator = LogisticRegression(
            labelCol="_label", weightCol="_weight", regParam=0.01, maxIter=50, tol=1e-4
        )
        self._store(estimator.fit(self._training_rows(df, label_column, "0D, 1D")))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column with the predicted probability of the positive class."""
        scored_df = LogisticRegressionModel.load(self._stored_path()).transform(
            self.features.vectorize(df)
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )


class StoredRegressor(_StoredModel):
    """Linear regression for a numeric label, using Huber loss for robustness to outliers."""

    def train(self, df: DataFrame, label_column: str = "label") -> None:
        estimator = LinearRegression(
            labelCol="_label", weightCol="_weight", loss="huber", maxIter=50, tol=1e-4
        )
        self._store(estimator.fit(self._training_rows(df, label_column, "0D")))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        scored_df = LinearRegressionModel.load(self._stored_path()).transform(
            self.features.vectorize(df)
        )
        return scored_df.select(*df.columns, "prediction")
