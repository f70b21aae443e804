"""Rating model queries: feature preparation, resampling, tree training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.models.tree_tuning import tune_by_bootstrap, tune_by_cross_validation
from creditroll.operators.sampling import (
    TEST,
    with_bootstrap_draws,
    with_folds,
    with_train_test_split,
)
from creditroll.plans import feature_export, learning_curve, rating_model
from creditroll.plans.catalogue import distinct_credit_values
from creditroll.plans.model_selection import select_rating_model
from creditroll.plans.rating_model import SPEC, RatingModel, Tuner
from creditroll.queries.catalogue import film_table
from creditroll.queries.common_sql import (
    DISTINCT_CREDITS_CTE,
    FEED_ROWS_CTE,
    lump_categories_sql,
)
from creditroll.schema import TITLED_MODEL_EXTRACT_SCHEMA
from creditroll.scratch import create_scratch_dir
from creditroll.sources.tables import read_credit_feed, read_credits, read_model_credits

_FEATURES = f"""{DISTINCT_CREDITS_CTE},
    feature_rows AS (
        SELECT row_id, rating,
            {lump_categories_sql("country", "distinct_credits", 10)} AS country,
            {lump_categories_sql("genre", "distinct_credits", 10)} AS genre,
            {lump_categories_sql("company", "distinct_credits", 10)} AS company,
            release_year
        FROM model_credits WHERE COLUMNS(* EXCLUDE (title)) IS NOT NULL AND NOT isnan(rating))"""

_CATEGORY_VALUES = """unnest(['country', 'genre', 'company']) AS column_name,
            unnest([country, genre, company]) AS level_value"""


def _read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_credits(spark, data_dir), read_model_credits(spark, data_dir)


def _tuning_candidates(spark: SparkSession, data_dir: str, tune: Tuner) -> DataFrame:
    path = create_scratch_dir(spark, "rating-model")
    tuning_result = rating_model.tune_rating_model(
        *_read_extracts(spark, data_dir), path, tune
    )
    return tuning_result.candidate_table(spark)


def model_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model vocabularies: the ten most frequent genres, companies and countries."""
    distinct_df = distinct_credit_values(
        read_credits(spark, data_dir), *SPEC.categories
    )
    return rating_model.build_vocabulary_table(distinct_df)


MODEL_VOCABULARIES_SQL = f"""
    WITH {DISTINCT_CREDITS_CTE}
    SELECT column_name,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level_value))::INT
            AS place,
        level_value, count(*) AS n_rows
    FROM (SELECT {_CATEGORY_VALUES} FROM distinct_credits)
    WHERE level_value IS NOT NULL GROUP BY column_name, level_value QUALIFY place <= 10
"""


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete model rows, with categories outside the main extract's vocabularies as `Other`."""
    credits_df, model_credits_df = _read_extracts(spark, data_dir)
    return rating_model.rating_features(
        model_credits_df, rating_model.fit_rating_vocabularies(credits_df)
    )


RATING_FEATURES_SQL = f"WITH {_FEATURES} SELECT * FROM feature_rows"


def rating_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the predictors as a numeric array, dropping each categorical column's first level."""
    return rating_model.design_matrix(rating_features(spark, data_dir))


_INDICATORS = ", ".join(
    f"[({name} = level)::DOUBLE FOR level IN list_sort(list(DISTINCT {name}) OVER ())[2:]]"
    for name in SPEC.categories
)

RATING_DESIGN_MATRIX_SQL = f"""
    WITH {_FEATURES}
    SELECT row_id, rating, list_concat({_INDICATORS}, [release_year::DOUBLE]) AS features
    FROM feature_rows
"""


def feature_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model extract as a sparse design matrix, and apply its saved encoder to the feed."""
    matrix_path = create_scratch_dir(spark, "features")
    feed_path = create_scratch_dir(spark, "features")
    model_credits_df = read_model_credits(spark, data_dir, TITLED_MODEL_EXTRACT_SCHEMA)
    feature_export.export_feature_matrix(
        model_credits_df, "rating", matrix_path, leave_out=["row_id", "title"]
    )
    feed_df = (
        read_credit_feed(spark, data_dir)
        .select("feed_id", *model_credits_df.columns[2:])
        .distinct()
    )
    feature_export.export_delivery(feed_df, "rating", matrix_path, feed_path)

    def read_export(path: str, origin: str, id_col: str) -> DataFrame:
        vector = F.unwrap_udt(F.col("features"))
        return feature_export.read_feature_matrix(spark, path).select(
            F.lit(origin).alias("origin"),
            F.col(id_col).alias("source_id"),
            "rating",
            vector["size"].alias("n_features"),
            vector["indices"].alias("positions"),
            vector["values"].alias("entries"),
            "unseen_columns",
        )

    return read_export(matrix_path, "model", "row_id").unionByName(
        read_export(feed_path, "feed", "feed_id")
    )


_TEXT_PREDICTORS = TITLED_MODEL_EXTRACT_SCHEMA.names[4:]

FEATURE_MATRIX_EXPORT_SQL = f"""
    WITH {FEED_ROWS_CTE},
    sources AS (
        SELECT origin, source_id, rating, release_year, [{", ".join(_TEXT_PREDICTORS)}] AS texts
        FROM (SELECT 'model' AS origin, row_id AS source_id, * FROM model_credits
                WHERE NOT isnan(rating)
            UNION ALL BY NAME SELECT 'feed' AS origin, feed_id AS source_id, * FROM feed_rows)
        WHERE release_year IS NOT NULL AND list_count(texts) = len(texts)),
    cells AS (SELECT *, generate_subscripts(texts, 1) AS n, unnest(texts) AS text FROM sources),
    levels AS (
        SELECT n, text, text > min(text) OVER (PARTITION BY n) AS is_coded
        FROM cells WHERE origin = 'model' GROUP BY n, text),
    numbered AS (SELECT *, (sum(is_coded::INT) OVER (ORDER BY n, text))::INT AS place FROM levels),
    gathered AS (
        SELECT origin, source_id, rating, release_year,
            coalesce(list(place ORDER BY n) FILTER (is_coded), []) AS ones,
            coalesce(list(n ORDER BY n) FILTER (is_coded IS NULL), []) AS unseen
        FROM cells LEFT JOIN numbered USING (n, text) GROUP BY ALL)
    SELECT origin, source_id, rating,
        (SELECT 1 + count(*) FROM levels WHERE is_coded)::INT AS n_features,
        if(release_year = 0, [], [0]) || ones AS positions,
        if(release_year = 0, [], [release_year::DOUBLE]) || [1::DOUBLE FOR one IN ones] AS entries,
        list_select({_TEXT_PREDICTORS}, unseen) AS unseen_columns
    FROM gathered
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the model rows to an exact, deterministic 70/30 train/test split."""
    return with_train_test_split(rating_features(spark, data_dir))


def held_out_rows_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows per country, with infrequent countries grouped as `Other`."""
    test_df = train_test_split(spark, data_dir).filter(F.col("split_name") == TEST)
    return test_df.groupBy("country").agg(F.count("*").alias("n_rows"))


def bootstrap_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's draw count in each of the 25 bootstrap resamples used for tuning."""
    usable_df = rating_model.filter_usable_rows(read_model_credits(spark, data_dir))
    return with_bootstrap_draws(usable_df.select("row_id"))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model row a cross-validation fold from 1 to 5."""
    usable_df = rating_model.filter_usable_rows(read_model_credits(spark, data_dir))
    return with_folds(usable_df.select("row_id", "rating"))


def rating_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate root split to show which categories and years explain ratings."""
    return rating_model.split_gains(rating_features(spark, data_dir))


RATING_SPLIT_GAINS_SQL = f"""
    WITH {_FEATURES},
    tests AS (
        SELECT column_name AS split_column, level_value AS split_level, NULL::DOUBLE AS split_year,
            count(*) AS n_pass, sum(rating) AS sum_pass
        FROM (SELECT rating, {_CATEGORY_VALUES} FROM feature_rows)
        GROUP BY column_name, level_value
        QUALIFY level_value > min(level_value) OVER (PARTITION BY column_name)
        UNION ALL
        SELECT 'release_year', NULL, (release_year::DOUBLE + lead(release_year) OVER years) / 2,
            (sum(count(*)) OVER years)::BIGINT, sum(sum(rating)) OVER years
        FROM feature_rows GROUP BY release_year WINDOW years AS (ORDER BY release_year)),
    sides AS (
        SELECT * EXCLUDE (sum_pass), sum_pass / n_pass AS mean_pass,
            (SELECT count(*) FROM feature_rows) - n_pass AS n_fail,
            (SELECT sum(rating) FROM feature_rows) - sum_pass AS sum_fail
        FROM tests)
    SELECT * EXCLUDE (sum_fail), sum_fail / n_fail AS mean_fail,
        pow((mean_pass - mean_fail) / (n_pass + n_fail), 2) * n_pass * n_fail
            / (SELECT nullif(var_pop(rating), 0) FROM feature_rows) AS gain
    FROM sides WHERE least(n_pass, n_fail) >= 7
"""


def rating_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a regression tree fitted on all model rows and pruned at cp 0.01."""
    model = rating_model.fit_rating_model(*_read_extracts(spark, data_dir))
    return rating_model.node_table(spark, model.tree)


def rating_tree_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested subtrees of `rating_tree` and the complexity parameter that selects each."""
    model = rating_model.fit_rating_model(*_read_extracts(spark, data_dir))
    return rating_model.pruning_table(spark, model.tree)


def rating_tree_tune_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three data-derived complexity parameters by out-of-bag error over 25 resamples."""
    return _tuning_candidates(spark, data_dir, tune_by_bootstrap)


def rating_tree_tune_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare complexity parameters 0.1, 0.05 and 0.01 using five-fold cross-validation."""
    return _tuning_candidates(spark, data_dir, tune_by_cross_validation)


def rating_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and save the model, and report its training and test errors."""
    path = create_scratch_dir(spark, "rating-model")
    return rating_model.train_rating_model(
        *_read_extracts(spark, data_dir), path
    ).report()


def rating_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate nine depth and leaf size settings with row-level and film-grouped folds."""
    model_credits_df = read_model_credits(spark, data_dir, TITLED_MODEL_EXTRACT_SCHEMA)
    path = create_scratch_dir(spark, "rating-model")
    return select_rating_model(read_credits(spark, data_dir), model_credits_df, path)


def rating_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test errors at three cp values for training fractions of 10% to 90%."""
    return learning_curve.rating_learning_curve(*_read_extracts(spark, data_dir))


def tuned_rating_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned tree's nodes, with the rules for each `leaf_id` in `rating_predictions`."""
    training_result = rating_model.train_rating_model(*_read_extracts(spark, data_dir))
    return rating_model.node_table(spark, training_result.model.tree)


def rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every training and test row with the tuned tree's prediction and errors."""
    return rating_model.train_rating_model(
        *_read_extracts(spark, data_dir)
    ).predictions()


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the `rating_tree` model, then predict a rating for every unrated film."""
    path = create_scratch_dir(spark, "rating-model")
    rating_model.fit_rating_model(*_read_extracts(spark, data_dir)).save(spark, path)
    model = RatingModel.load(spark, path)
    return rating_model.predict_unrated_films(film_table(spark, data_dir), model)


def rating_error_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate `rating_tree` on the full main extract by country, grouping rare ones as `Other`."""
    credits_df, model_credits_df = _read_extracts(spark, data_dir)
    model = rating_model.fit_rating_model(credits_df, model_credits_df)
    distinct_df = distinct_credit_values(credits_df, "rating", *SPEC.predictors)
    return rating_model.errors_by_country(distinct_df, model)


def baseline_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors of the global and per-category mean baselines, for comparison with the tree."""
    credits_df, model_credits_df = _read_extracts(spark, data_dir)
    distinct_df = distinct_credit_values(credits_df, "rating", *SPEC.categories)
    return rating_model.baseline_errors(distinct_df, model_credits_df)


BASELINE_ERROR_METRICS_SQL = f"WITH {DISTINCT_CREDITS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{baseline}' AS baseline, count(rating - prediction) AS n_rows,
        avg(abs(rating - prediction)) AS mae, avg(pow(rating - prediction, 2)) AS mse,
        sqrt(mse) AS rmse
    FROM (SELECT {join_key} AS level, rating FROM model_credits WHERE NOT isnan(rating))
    JOIN (SELECT {join_key} AS level, avg(rating) AS prediction FROM distinct_credits GROUP BY 1)
        USING (level)
    """
    for baseline, join_key in [
        ("overall", "true"),
        *[(name, name) for name in SPEC.categories],
    ]
)
