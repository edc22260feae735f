"""Shared job helpers for writing train and test tables, caching stages, reporting metrics and submitting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from clickframe import __version__
from clickframe.operators.blending import CautiousBlend
from clickframe.operators.metrics import compute_metrics
from clickframe.operators.predictions import with_score_columns
from clickframe.operators.submissions import fill_by_id
from clickframe.runtime import materialize, run_concurrently
from clickframe.sources.outputs import OutputFolder
from clickframe.sources.run_logs import append_run, result_line
from clickframe.sources.storage import StoragePath

log = logging.getLogger(__name__)

Tables = tuple[DataFrame, DataFrame]

_MANIFEST = "complete.json"


def split_train_test(combined_df: DataFrame) -> Tables:
    """Split into train (`clicked` last) and test (no `clicked`). Each scans only its own branch of the union."""
    train_df = combined_df.where("dataset = 'train'").selectExpr(
        "* EXCEPT (dataset, clicked)", "clicked"
    )
    return train_df, combined_df.where("dataset = 'test'").drop("dataset", "clicked")


def write_train_test(
    folder: OutputFolder,
    train_df: DataFrame,
    test_df: DataFrame,
    *,
    dictionaries: bool = True,
) -> Tables:
    """Write both tables concurrently and return DataFrames backed by the written files."""
    written_train_df, written_test_df = run_concurrently(
        folder.spark,
        lambda: folder.write_table("train", train_df, dictionaries=dictionaries),
        lambda: folder.write_table("test", test_df, dictionaries=dictionaries),
    )
    return written_train_df, written_test_df


def load_or_build(
    folder: OutputFolder,
    sources: Sequence[str | None],
    build: Callable[[], Tables],
    *,
    dictionaries: bool = True,
) -> Tables:
    """Reuse the train and test tables if a completed run built them from the same inputs; otherwise rebuild."""
    source_paths = [StoragePath(folder.spark, path) for path in sources if path]
    manifest = {
        "version": __version__,
        "sources": [path.fingerprint() for path in source_paths if path.exists()],
    }
    if folder.read_json_if_complete(_MANIFEST) == manifest and folder.has_tables(
        "train", "test"
    ):
        log.info("reusing the tables in %s", folder.root)
        return folder.read_table("train"), folder.read_table("test")
    folder.write_json(_MANIFEST, {})
    tables = write_train_test(folder, *build(), dictionaries=dictionaries)
    folder.write_json(_MANIFEST, manifest)
    return tables


def compute_holdout_metrics(
    result_df: DataFrame, pred_col: str = "p"
) -> dict[str, float | None]:
    """Compute all metrics on the labeled rows of a training job's result."""
    return (
        compute_metrics(
            with_score_columns(result_df.where("label IS NOT NULL"), pred_col), []
        )
        .first()
        .asDict()
    )


def compute_fold_metrics(result_df: DataFrame, pred_col: str = "p") -> dict:
    """Compute per-fold and overall metrics in a single pass."""
    holdout_df = with_score_columns(result_df.where("fold IS NOT NULL"), pred_col)
    exploded_df = holdout_df.selectExpr(
        "explode(array(fold, NULL)) AS fold", "score", "positive"
    )
    metrics_by_fold = {
        row.fold: row.asDict()
        for row in compute_metrics(exploded_df, ["fold"]).collect()
    }
    overall = metrics_by_fold.pop(None)
    return {
        "overall": overall,
        "folds": [metrics_by_fold[fold] for fold in sorted(metrics_by_fold)],
    }


def write_submission(folder: OutputFolder, submission_df: DataFrame) -> DataFrame:
    """Write a submission's `id` and `clicked` columns as CSV, in template order."""
    submission_df, id_header = materialize(submission_df), submission_df.schema[
        "id"
    ].metadata.get("header", "id")
    folder.write_csv(
        "submission",
        submission_df.orderBy("line_no").selectExpr(f"id AS {id_header}", "clicked"),
    )
    return submission_df


def select_test_predictions(
    result_df: DataFrame, output_col: str, pred_col: str = "p"
) -> DataFrame:
    return result_df.where("stage = 'test'").selectExpr(
        "id", f"{pred_col} AS {output_col}"
    )


def submit(folder: OutputFolder, template_df: DataFrame, result_df: DataFrame) -> None:
    """Join a training job's test predictions to the template on `id` and write the submission."""
    write_submission(
        folder, fill_by_id(template_df, select_test_predictions(result_df, "clicked"))
    )


def log_blend_metrics(
    folder: OutputFolder,
    version: str,
    seed: int,
    blend: CautiousBlend,
    *extra_lines: str,
) -> None:
    """Append the sequence model, tree model and blend metrics to the results log."""
    lines = [result_line("NET", blend.first), result_line("TREES", blend.second)]
    append_run(
        folder.child("logs"),
        version,
        seed,
        [*lines, result_line("ENS", blend.blend, W=blend.weight), *extra_lines],
    )
