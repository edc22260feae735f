"""Jobs that build submissions from precomputed predictions.

`valid` and `test` are paths to the holdout and test prediction tables described in
`operators.predictions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.jobs.common import log_blend_metrics, write_submission
from clickframe.operators import calibration, submissions
from clickframe.operators.blending import cautious_blend, linear_blend_search
from clickframe.operators.predictions import (
    average_fold_predictions,
    get_validation_scores,
    filter_by_model,
    pair_model_predictions,
)
from clickframe.operators.splits import SEED
from clickframe.runtime import materialize
from clickframe.sources.outputs import OutputFolder
from clickframe.sources.tables import read_table, read_template


def submit_calibrated(
    spark: SparkSession, valid: str, test: str, template: str, output: str, model: str
) -> DataFrame:
    """Submit one model's fold-averaged predictions, with temperature scaling fitted on its holdout predictions."""
    template_df = read_template(spark, template)
    predictions_df = read_table(spark, test)
    temperature = calibration.best_temperature(
        get_validation_scores(filter_by_model(read_table(spark, valid), model))
    )
    submission_df = submissions.calibrated_submission(
        template_df, predictions_df, model, temperature
    )
    return write_submission(OutputFolder.claim(spark, output), submission_df)


def submit_mean_blend(
    spark: SparkSession, test: str, template: str, output: str
) -> DataFrame:
    """Submit the mean of all models' fold-averaged predictions."""
    submission_df = submissions.mean_blend_submission(
        read_template(spark, template), read_table(spark, test)
    )
    return write_submission(OutputFolder.claim(spark, output), submission_df)


def submit_by_position(
    spark: SparkSession, test: str, template: str, output: str, model: str
) -> DataFrame:
    """Submit one model's predictions in id order, truncated or padded to the template's length."""
    predictions_df = average_fold_predictions(
        filter_by_model(read_table(spark, test), model)
    ).withColumnRenamed("p_mean", "p")
    submission_df = submissions.fill_by_position(
        read_template(spark, template), predictions_df
    )
    return write_submission(OutputFolder.claim(spark, output), submission_df)


def submit_cautious_blend(
    spark: SparkSession,
    valid: str,
    test: str,
    template: str,
    output: str,
    sequence_model: str,
    tree_model: str,
    version: str = "blend",
    seed: int = SEED,
) -> DataFrame:
    """Submit a logit blend of two models using a conservatively selected weight, and log the run."""
    blend = cautious_blend(
        pair_model_predictions(read_table(spark, valid), sequence_model, tree_model)
    )
    submission_df = submissions.logit_blend_submission(
        read_template(spark, template),
        read_table(spark, test),
        sequence_model,
        tree_model,
        blend.weight,
    )
    folder = OutputFolder.claim(spark, output)
    written_df = write_submission(folder, submission_df)
    log_blend_metrics(folder, version, seed, blend)
    return written_df.withColumnsRenamed(
        {"p_first": "p_seq", "p_second": "p_trees", "weight": "seq_weight"}
    )


def search_linear_blend(
    spark: SparkSession, valid: str, output: str, network_model: str, tree_model: str
) -> DataFrame:
    """Grid-search the linear blend weight for two models and save the best weight as JSON."""
    grid_df = linear_blend_search(
        pair_model_predictions(read_table(spark, valid), network_model, tree_model)
    )
    grid_df = materialize(grid_df.withColumnRenamed("weight", "tree_weight"))
    best_row = grid_df.where("is_best").select("tree_weight", "log_loss").first()
    OutputFolder.claim(spark, output).report("blend", best_row.asDict())
    return grid_df


def calibrate_folds(
    spark: SparkSession, valid: str, test: str, output: str
) -> DataFrame:
    """Fit Platt scaling per fold, write the calibrated test predictions and return per-fold diagnostics."""
    holdout_df = get_validation_scores(read_table(spark, valid))
    platt_params = calibration.fit_fold_platt(holdout_df)
    calibrated_df = calibration.fold_platt_predictions(
        read_table(spark, test), platt_params
    )
    OutputFolder.claim(spark, output).write_table("predictions", calibrated_df)
    return calibration.fold_platt_diagnostics(holdout_df, platt_params)
