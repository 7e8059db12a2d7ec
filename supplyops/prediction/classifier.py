"""Logistic regression on categorical features, shared by the two risk models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from supplyops.operators.spines import create_local_df
from supplyops.schemas import BIGINT, DOUBLE, schema_of
from supplyops.sources.scratch import create_scratch_dir, scratch_tables

_GROUPS_PER_TASK = 100_000
_MAX_ITERATIONS = 30
_PROBABILITY_DIGITS = 6


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label: Column, hash_bits: int
) -> PipelineModel:
    """Fit a classifier on string features. Unseen and null values do not contribute to the score.

    Examples are first counted by feature values and label, so the table is read once and the solver
    iterates over the weighted groups. Feature hashing avoids collecting a vocabulary.
    """
    spark = examples.sparkSession
    counts = examples.groupBy(
        *feature_cols, label.cast("double").alias("label")
    ).count()
    # Add one featureless example per class so the fit is defined for empty or single-class training data.
    prior = create_local_df(
        spark, [(0.0, 1), (1.0, 1)], schema_of(label=DOUBLE, count=BIGINT)
    )
    with scratch_tables(spark) as materializer:
        groups = materializer(counts.unionByName(prior, allowMissingColumns=True))
        group_count, example_count = groups.agg(count("*"), F.sum("count")).first()
        # Repartition and sort deterministically so the fit does not depend on the input partitioning.
        groups = groups.repartition(
            group_count // _GROUPS_PER_TASK + 1, *feature_cols
        ).sortWithinPartitions(groups.columns)
        hasher = FeatureHasher(
            inputCols=list(feature_cols), outputCol="features", numFeatures=2**hash_bits
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / example_count,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return _strip_training_summary(
            Pipeline(stages=[hasher, regression]).fit(groups), spark
        )


def predicted_probability() -> Column:
    """Return the positive class probability from a classifier's output."""
    return F.round(vector_to_array(col("probability"))[1], _PROBABILITY_DIGITS)


def _strip_training_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Save and reload the model to drop its training summary, whose session reference is not always serializable."""
    path = f"{create_scratch_dir(spark)}/model"
    model.save(path)
    return PipelineModel.load(path)
