"""Gradient-boosted tree outage classifier, bundled with its fitted feature scaler."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit, try_divide

from gridomen.execution import run_concurrently, materialize
from gridomen.operators.labels import is_positive
from gridomen.operators.scaling import SCALED, FittedScaler, FeatureTransform
from gridomen.settings import Boosting, Scaling
from gridomen.sources.files import FileSystem
from gridomen.sources.versioned import VersionedFolder

# Boosting runs a Spark job per tree level, so tasks must be large enough to amortize scheduling overhead.
MIN_EXAMPLES_PER_TASK = 20_000
MAX_EXAMPLES_PER_TASK = 2_000_000

_METADATA_FILE = "model.json"
_TREES_DIR = "trees"


@dataclass(frozen=True)
class OutageModel:
    """A fitted classifier. Without features or both classes, it has no trees and predicts the base rate."""

    scaler: FittedScaler
    examples: int
    positives: int
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        columns: Sequence[str],
        scaling: Scaling,
        boosting: Boosting,
    ) -> "OutageModel":
        """Fit the scaler and then the trees on ``examples``, which is scanned three times."""
        class_counts = examples.agg(count("*"), count_if(is_positive()))
        scaler, ((num_examples, num_positives),) = run_concurrently(
            examples.sparkSession,
            lambda: FittedScaler.fit(examples, columns, scaling),
            class_counts.collect,
        )
        if not scaler.features or num_positives in (0, num_examples):
            return cls(scaler, num_examples, num_positives, None)
        trees = _fit_trees(scaler.transform(examples), num_examples, boosting)
        return cls(scaler, num_examples, num_positives, trees)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutageModel":
        """Load a model written by ``save``."""
        path = VersionedFolder(spark, path).current("the trained model")
        metadata = json.loads(FileSystem(spark).read_text(f"{path}/{_METADATA_FILE}"))
        transforms = {
            name: FeatureTransform(**metadata["recipes"][name])
            for name in metadata["features"]
        }
        trees = (
            GBTClassificationModel.load(f"{path}/{_TREES_DIR}")
            if metadata["has_trees"]
            else None
        )
        scaler = FittedScaler(transforms, metadata["box_cox_lambda"])
        return cls(scaler, metadata["examples"], metadata["positives"], trees)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees and metadata, including the ordered feature list, as a new version."""
        metadata = {
            "features": self.features,
            "recipes": {
                name: asdict(transform)
                for name, transform in self.scaler.recipes.items()
            },
            "box_cox_lambda": self.scaler.box_cox_lambda,
            "examples": self.examples,
            "positives": self.positives,
            "has_trees": self.trees is not None,
        }
        with VersionedFolder(spark, path).new_version() as folder:
            if self.trees is not None:
                self.trees.save(f"{folder}/{_TREES_DIR}")
            FileSystem(spark).write_text(
                f"{folder}/{_METADATA_FILE}", json.dumps(metadata, indent=2)
            )

    @property
    def features(self) -> list[str]:
        """Input feature names, in training order."""
        return self.scaler.features

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances, as each feature's share of the total split gain."""
        if self.trees is None:
            return dict.fromkeys(self.features, 0.0)
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )

    def score_scaled(self, df: DataFrame) -> DataFrame:
        """Add ``p_outage`` from the ``scaled`` column; null if the training set was empty."""
        if self.trees is None:
            base_rate = try_divide(lit(self.positives), lit(self.examples))
            return df.withColumn("p_outage", base_rate)
        scored = self.trees.transform(
            df.withColumn("features", array_to_vector(col(SCALED)))
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("p_outage")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Apply the fitted scaler to raw features and add ``p_outage``."""
        return self.score_scaled(self.scaler.transform(df)).drop(SCALED)


def _fit_trees(
    scaled: DataFrame, num_examples: int, boosting: Boosting
) -> GBTClassificationModel:
    """Fit the GBT model, repartitioning and sorting by key so the result is independent of input order."""
    keys = ["dev_name", "eval_date"]
    rows_per_core = num_examples / scaled.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(
        max(rows_per_core, MIN_EXAMPLES_PER_TASK), MAX_EXAMPLES_PER_TASK
    )
    partitioned = scaled.repartition(math.ceil(num_examples / rows_per_task), *keys)
    train_df = partitioned.sortWithinPartitions(*keys).select(
        array_to_vector(col(SCALED)).alias("features"),
        is_positive().cast("double").alias("label"),
    )
    classifier = GBTClassifier(
        maxIter=boosting.trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        minInstancesPerNode=boosting.min_leaf_examples,
        seed=boosting.seed,
        # Every task deserializes all trees since the last checkpoint, and deep trees grow with the training set.
        checkpointInterval=1,
    )
    if boosting.min_improvement:
        # MLlib's early stopping only uses validation rows, so duplicate the training set for validation.
        train_df = train_df.withColumn("watched", explode(lit([False, True])))
        classifier.setParams(
            validationIndicatorCol="watched", validationTol=boosting.min_improvement
        )
    return classifier.fit(materialize(train_df))
