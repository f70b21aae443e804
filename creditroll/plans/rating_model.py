"""A regression tree that predicts a film's rating from its country, genre, company and year.

The model is trained on a second extract, while its vocabularies are fitted on the main one. The
train/test split is by row id, so a film's credits can land in both sets and the test error is
optimistic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import create_local_df, require_columns
from creditroll.functions.arithmetic import stable_sum
from creditroll.ml.feature import CategoryLumperModel
from creditroll.ml.regression import TreeRegressorModel
from creditroll.ml.stages import portable
from creditroll.models.split_search import SplitSearch, TreeSpec
from creditroll.models.tree import NODE_SCHEMA, Complexity, RegressionTree
from creditroll.models.tree_growth import DEFAULT_CP, fit_tree
from creditroll.models.tree_tuning import TunedTree, tune_by_bootstrap
from creditroll.operators.cleaning import drop_incomplete_rows
from creditroll.operators.encoding import (
    Levels,
    most_frequent_values,
    fit_levels,
    fit_vocabularies,
    indicator_array,
    lump_rare_categories,
)
from creditroll.operators.joins import lookup_join
from creditroll.operators.metrics import error_metrics, with_errors
from creditroll.operators.sampling import SEED, TRAIN, with_train_test_split
from creditroll.plans.catalogue import distinct_credit_values
from creditroll.schema import EXTRACT_SCHEMA, MODEL_EXTRACT_SCHEMA
from creditroll.sources.commits import Table
from creditroll.sources.exports import publish

SPEC = TreeSpec(
    "rating", categories=("country", "genre", "company"), numbers=("release_year",)
)
VOCABULARY_SIZE = 10
TRAIN_SHARE = 0.7

# `tune_by_bootstrap` or `tune_by_cross_validation`.
Tuner = Callable[..., TunedTree]


def build_vocabulary_table(deduped_credits: DataFrame) -> DataFrame:
    """Return the countries, genres and companies in the model's vocabulary, with credit counts."""
    return most_frequent_values(
        deduped_credits, dict.fromkeys(SPEC.categories, VOCABULARY_SIZE)
    )


def fit_rating_vocabularies(credits: DataFrame, size: int = VOCABULARY_SIZE) -> Levels:
    """Return the values listed by `build_vocabulary_table`, keyed by column."""
    sizes = dict.fromkeys(SPEC.categories, size)
    return fit_vocabularies(distinct_credit_values(credits, *SPEC.categories), sizes)


def filter_usable_rows(model_credits: DataFrame) -> DataFrame:
    """Drop incomplete rows. Language, person and role are required despite not being predictors."""
    return drop_incomplete_rows(model_credits, MODEL_EXTRACT_SCHEMA.names)


def rating_features(model_credits: DataFrame, vocabularies: Levels) -> DataFrame:
    """Build the model input: each usable row's rating and predictors, rare categories lumped."""
    usable_rows = filter_usable_rows(model_credits).select(
        "row_id", SPEC.target, *SPEC.predictors
    )
    return lump_rare_categories(usable_rows, vocabularies)


def design_matrix(features: DataFrame) -> DataFrame:
    """One-hot encode the categorical predictors, dropping each first level, and append the year."""
    indicators = indicator_array(fit_levels(features, SPEC.categories), drop_first=True)
    feature_array = F.concat(indicators, F.array(*SPEC.numbers)).cast("array<double>")
    return features.select("row_id", SPEC.target, feature_array.alias("features"))


def split_gains(features: DataFrame) -> DataFrame:
    """Return every candidate root split with its relative reduction in squared error."""
    splits = SplitSearch(features, SPEC).first_splits()
    return splits.withColumnRenamed("split_threshold", "split_year")


def node_table(spark: SparkSession, tree: RegressionTree) -> DataFrame:
    """Return a rating tree's nodes. Rows matching node k's split go to 2k, the rest to 2k + 1."""
    renames = {"mean": "mean_rating", "split_threshold": "split_year"}
    return tree.to_frame(spark).withColumnsRenamed(renames)


def pruning_table(
    spark: SparkSession, tree: RegressionTree, min_cp: Complexity = DEFAULT_CP
) -> DataFrame:
    """Return the pruning path of a tree fitted at `min_cp`, with each subtree's smallest cp."""
    path = tree.pruning_path(min_cp)
    steps = [(n_splits, float(cp), float(error)) for n_splits, cp, error in path]
    return create_local_df(
        spark, steps, "n_splits int, cp double, relative_error double"
    )


@dataclass(frozen=True)
class RatingModel:
    """A fitted tree and the vocabularies needed to score credits."""

    vocabularies: Levels
    tree: RegressionTree

    def score(self, df: DataFrame) -> DataFrame:
        """Drop rows without a year, lump rare categories, and add `leaf_id` and `prediction`."""
        return self.tree.predict(
            lump_rare_categories(
                drop_incomplete_rows(df, SPEC.numbers), self.vocabularies
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Replace the model at `path`. Tree and vocabularies share one row to update atomically."""
        schema = f"vocabularies map<string, array<string>>, nodes array<struct<{NODE_SCHEMA}>>"
        row = (dict(self.vocabularies), self.tree.to_rows())
        Table(spark, path).commit(create_local_df(spark, [row], schema))

    def pipeline(self) -> PipelineModel:
        """Build a `pyspark.ml` pipeline that lumps rare categories and then applies the tree."""
        regressor = TreeRegressorModel(
            labelCol=SPEC.target, categoryCols=SPEC.categories, numberCols=SPEC.numbers
        )
        regressor.tree = self.tree
        return PipelineModel(
            [CategoryLumperModel(vocabularies=dict(self.vocabularies)), regressor]
        )

    def export(self, spark: SparkSession, path: str) -> str:
        """Publish the `portable` pipeline and return the directory for `PipelineModel.load`."""
        return publish(spark, path, portable(self.pipeline()).save)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load the latest model saved at `path`."""
        saved = Table(spark, path).latest().first()
        return cls(saved.vocabularies, RegressionTree.from_rows(saved.nodes))


def fit_rating_model(
    credits: DataFrame, model_credits: DataFrame, cp: Complexity = DEFAULT_CP
) -> RatingModel:
    """Fit the model on all usable rows with a fixed complexity parameter."""
    vocabularies = fit_rating_vocabularies(credits)
    tree = fit_tree(rating_features(model_credits, vocabularies), SPEC, cp)
    return RatingModel(vocabularies, tree)


def tune_rating_model(
    credits: DataFrame,
    model_credits: DataFrame,
    model_path: str,
    tune: Tuner = tune_by_bootstrap,
) -> TunedTree:
    """Tune on all usable rows, with no held-out test set, and save the selected tree."""
    vocabularies = fit_rating_vocabularies(credits)
    tuning = tune(rating_features(model_credits, vocabularies), SPEC)
    RatingModel(vocabularies, tuning.tree).save(credits.sparkSession, model_path)
    return tuning


@dataclass(frozen=True)
class TrainingResult:
    """A tuned model, with the feature rows and their `split_name`."""

    model: RatingModel
    tuning: TunedTree
    rows: DataFrame

    def predictions(self) -> DataFrame:
        """Return every training and test row with its leaf, prediction and errors."""
        return with_errors(self.model.tree.predict(self.rows), SPEC.target)

    def report(self) -> DataFrame:
        """Return training and test error metrics. The result is empty if nothing was trained."""
        metrics = error_metrics(self.predictions(), SPEC.target, by=["split_name"])
        return metrics.filter(F.col("n_rows") > 0).withColumns(
            {
                "cp": F.lit(float(self.tuning.cp)),
                "n_leaves": F.lit(len(self.model.tree.leaves)),
            }
        )


def train_rating_model(
    credits: DataFrame,
    model_credits: DataFrame,
    model_path: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    tune: Tuner = tune_by_bootstrap,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> TrainingResult:
    """Prepare features, split them, and tune and fit a tree on the training set only.

    If `model_path` is set, the model is saved and reloaded, so the reported errors reflect the
    persisted model that other jobs will use.
    """
    require_columns(credits, EXTRACT_SCHEMA.names, "The main extract")
    require_columns(model_credits, MODEL_EXTRACT_SCHEMA.names, "The model extract")
    vocabularies = fit_rating_vocabularies(credits, vocabulary_size)
    features = with_train_test_split(
        rating_features(model_credits, vocabularies), train_share, seed
    )
    tuning = tune(features.filter(F.col("split_name") == TRAIN), SPEC, seed=seed)
    model = RatingModel(vocabularies, tuning.tree)
    if model_path:
        model.save(credits.sparkSession, model_path)
        model = RatingModel.load(credits.sparkSession, model_path)
    return TrainingResult(model, tuning, features)


def predict_unrated_films(films: DataFrame, model: RatingModel) -> DataFrame:
    """Predict a rating for every film that has a year but no rating."""
    scored = model.score(films.filter(F.col("rating").isNull()))
    return scored.select("row_id", "title", "leaf_id", "prediction")


def errors_by_country(deduped_credits: DataFrame, model: RatingModel) -> DataFrame:
    """Compute error metrics on rated credits per country, with rare countries lumped together."""
    return error_metrics(
        model.score(drop_incomplete_rows(deduped_credits, ["rating"])),
        "rating",
        by=["country"],
    )


def baseline_errors(deduped_credits: DataFrame, model_credits: DataFrame) -> DataFrame:
    """Compute baseline error metrics on the model extract. Each baseline predicts the main
    extract's mean rating, either overall or for the row's genre, country or company."""
    baselines = ["overall", *SPEC.categories]

    def count_ratings(df: DataFrame) -> DataFrame:
        rated = drop_incomplete_rows(df, ["rating"]).withColumn("overall", F.lit(""))
        unpivoted = rated.unpivot(["rating"], baselines, "baseline", "level").dropna()
        return unpivoted.groupBy("baseline", "level", "rating").agg(
            F.count("*").alias("n")
        )

    mean = stable_sum(F.col("rating") * F.col("n")) / F.sum("n")
    means = (
        count_ratings(deduped_credits)
        .groupBy("baseline", "level")
        .agg(mean.alias("prediction"))
    )
    predictions = lookup_join(
        count_ratings(model_credits), means, ["baseline", "level"]
    )
    all_baselines = create_local_df(
        deduped_credits.sparkSession, zip(baselines), "baseline string"
    )
    padded = predictions.unionByName(all_baselines, allowMissingColumns=True)
    return error_metrics(padded, "rating", by=["baseline"], weight="n")
