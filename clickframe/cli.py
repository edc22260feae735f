"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickframe.jobs import (
    cleaning,
    ensembles,
    experiments,
    features,
    ingestion,
    profiling,
    sampling,
    submitting,
    training,
)
from clickframe.queries.catalog import run_query
from clickframe.session import build_session
from clickframe.streaming import rows, totals

JOBS: Sequence[Callable[..., DataFrame]] = (
    ingestion.split_into_part_files,
    ingestion.ingest_csv_export,
    profiling.report_sequences,
    profiling.diagnose_columns,
    profiling.count_values,
    profiling.restore_categories,
    cleaning.clean_by_plan,
    cleaning.clean_by_advice,
    cleaning.clean_by_typed_plan,
    cleaning.clip_to_tail_bounds,
    features.fit_enrichment,
    features.enrich_impressions,
    features.bin_by_fold,
    features.prepare_model_ready_tables,
    features.build_aggregate_features,
    sampling.draw_sample,
    sampling.deal_forward_folds,
    training.train_raw_model,
    training.score_table,
    training.train_hash_holdout_predict,
    training.trace_learning_curve,
    training.train_and_reload,
    training.train_cleaned_submit,
    training.train_aggregate_submit,
    training.train_sequence_submit,
    experiments.train_kfold_calibrate_submit,
    experiments.search_tree_settings,
    experiments.tune_train_submit,
    experiments.repeat_seeded_runs,
    experiments.validate_forward_in_time,
    experiments.load_leaderboard,
    ensembles.train_ensemble_submit,
    ensembles.train_four_model_submit,
    ensembles.train_interaction_kfold,
    ensembles.train_typed_plan_blend,
    ensembles.train_sequence_tree_blend,
    submitting.calibrate_folds,
    submitting.search_linear_blend,
    submitting.submit_calibrated,
    submitting.submit_mean_blend,
    submitting.submit_cautious_blend,
    submitting.submit_by_position,
    rows.enrich_arrivals,
    rows.clean_arrivals,
    rows.split_arrivals,
    rows.score_arrivals,
    totals.count_arriving_categories,
    totals.count_arriving_tokens,
    run_query,
)

# argparse arguments by parameter annotation. Any other annotation is parsed as a single string.
_OPTION_STYLES = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
    "TreeSettings": {"type": json.loads, "metavar": "JSON"},
    "NetworkSettings": {"type": json.loads, "metavar": "JSON"},
}


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickframe", description="Run one job on Spark."
    )
    parser.add_argument(
        "--master", help="a Spark master URL; by default the one that spark-submit sets"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = _OPTION_STYLES.get(
                parameter.annotation.removesuffix(" | None"), {}
            )
            if parameter.default is parameter.empty:
                kwargs = {**kwargs, "required": True}
            else:
                kwargs = {
                    **kwargs,
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., DataFrame]] = JOBS
) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickframe").setLevel(logging.INFO)
    job = options.pop("job")
    master = options.pop("master")
    job(SparkSession.getActiveSession() or build_session(master), **options).show(50)
