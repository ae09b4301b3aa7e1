"""Jobs for model evaluation, threshold tuning and ensembling based on logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bagframe.domain import LOWER, PROBABILITY_COLUMNS
from bagframe.evaluation import combining, metrics, thresholds
from bagframe.functions.classes import class_code, argmax_class, two_stage_class
from bagframe.operators.counts import repartition_small_input, value_counts
from bagframe.operators.quantiles import summary_statistics
from bagframe.sources.sinks import write_csv, write_table
from bagframe.sources.tables import read_table, read_train
from bagframe.sources.workspace import checkpoint, resolve_output_dir

BLENDED_MODELS = ("boosted", "forest")
TABULATED_MODELS = ("boosted", "forest", "linear")

# First-stage decision threshold used for the logged two-stage model.
LOGGED_FIRST_STAGE_THRESHOLD = 0.4

NO_PREDICTION = -1

ERROR_PROFILE_COLUMNS = ("education_num", "capital_gain", "hours_per_week")


def _read_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_predictions(read_table(spark, data_dir, "holdout_scores"))


def _read_two_stage_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    stage_scores_df = read_table(spark, data_dir, "stage_scores")
    return stage_scores_df.withColumn(
        "y_pred", two_stage_class(LOGGED_FIRST_STAGE_THRESHOLD)
    )


def class_f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class, to show which class lowers the macro F1."""
    return metrics.classification_report(
        _read_logged_predictions(spark, data_dir), ["model"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nine cells of each model's confusion matrix."""
    return metrics.confusion_cells(_read_logged_predictions(spark, data_dir), ["model"])


def fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 per model and fold, and flag whether it is stable across folds."""
    return metrics.compute_fold_scores(
        _read_logged_predictions(spark, data_dir), ["model"]
    )


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the individual models and the two-stage model by F1 and gain over the baseline."""
    single_model_df = _read_logged_predictions(spark, data_dir).selectExpr(
        "'model:' || model as strategy", "y_true", "y_pred"
    )
    two_stage_df = _read_two_stage_predictions(spark, data_dir).selectExpr(
        "'two_stage' as strategy", "y_true", "y_pred"
    )
    metrics_df = metrics.score(
        single_model_df.unionByName(two_stage_df), ["strategy"]
    ).filter("n_rows > 0")
    return metrics.with_best_flag(
        metrics.with_baseline_gains(
            metrics_df.select("strategy", "n_rows", *metrics.F1_COLUMNS)
        ),
        "strategy",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 over a grid of 25 class threshold combinations."""
    return thresholds.sweep_class_thresholds(
        repartition_small_input(read_table(spark, data_dir, "holdout_scores")),
        ["model"],
    )


def two_stage_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-stage model's F1 for each first-stage threshold, pooled over all folds."""
    return thresholds.sweep_first_stage(read_table(spark, data_dir, "stage_scores"))


def blend_and_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the boosted and forest scores, and predict each person's class before and after threshold tuning."""
    blended_df = checkpoint(
        combining.blend(read_table(spark, data_dir, "holdout_scores"), BLENDED_MODELS)
    )
    return thresholds.with_tuned_class(
        blended_df.withColumn("y_pred", argmax_class()), "y_tuned"
    )


def bag_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class per model and household, by both mean probability and majority vote."""
    return combining.household_votes(read_table(spark, data_dir, "holdout_scores"))


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature statistics of each model's false negatives and true positives for the ``lower`` class."""
    outcomes_df = (
        _read_logged_predictions(spark, data_dir)
        .filter(col("y_true") == LOWER)
        .selectExpr(
            "row_id", "model", "if(y_pred = y_true, 'correct', 'wrong') as outcome"
        )
    )
    persons_df = outcomes_df.join(read_train(spark, data_dir), "row_id")
    counts_df = value_counts(persons_df, ERROR_PROFILE_COLUMNS, by=["model", "outcome"])
    return summary_statistics(counts_df, ["model", "outcome", "feature"])


def prediction_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each scored person's true class and every strategy's prediction, using -1 for missing predictions."""
    output_dir = resolve_output_dir(spark, output_dir, "prediction-table")
    single_model_df = (
        read_table(spark, data_dir, "holdout_scores")
        .withColumn("y_pred", argmax_class())
        .selectExpr(
            "row_id",
            *(
                f"if(model = '{model}', y_pred, null) as pred_{model}"
                for model in TABULATED_MODELS
            ),
        )
    )
    two_stage_df = _read_two_stage_predictions(spark, data_dir).selectExpr(
        "row_id", "y_pred as pred_two_stage"
    )
    predictions_df = single_model_df.unionByName(two_stage_df, allowMissingColumns=True)
    pivoted_df = predictions_df.groupBy("row_id").agg(
        *(
            expr(f"coalesce(max({name}), {NO_PREDICTION}) as {name}")
            for name in predictions_df.drop("row_id").columns
        )
    )
    persons_df = read_train(spark, data_dir).select(
        "row_id", "bag_id", class_code().alias("y_true")
    )
    result_df = write_table(
        persons_df.join(pivoted_df, "row_id"), output_dir, "predictions"
    )
    write_csv(result_df, output_dir, "predictions_csv")
    return result_df


def submission_from_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the submission from logged test scores, averaging across models per person, then per household."""
    scores_df = (
        read_table(spark, data_dir, "test_scores")
        .dropna(subset=["bag_id", *PROBABILITY_COLUMNS])
        .distinct()
    )
    person_scores_df = scores_df.groupBy("bag_id", "row_id").agg(
        *combining.mean_probabilities()
    )
    template_df = read_table(spark, data_dir, "submission_template")
    labelled_df = combining.label_template(
        template_df, combining.household_means(person_scores_df)
    )
    submission_df = combining.write_submission(
        labelled_df, template_df, resolve_output_dir(spark, output_dir, "submission")
    )
    return submission_df.selectExpr("bag_id", "label", "n_rows as n_persons")
