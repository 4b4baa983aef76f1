"""Queries for logging and comparing runs. Queries that append entries write to a stored copy of the log."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec import schemas
from basketrec.frames import union_with_label
from basketrec.operators import comparison
from basketrec.operators.lists import get_offer_lists
from basketrec.operators.ratings import FREQUENCY2, QUANTITY
from basketrec.plans import bookkeeping
from basketrec.sources.run_logs import RunLog, RunLogs
from basketrec.sources.tables import Tables
from basketrec.tuning.selection import best_algorithms
from basketrec.workspace import new_scratch_folder

_SEARCH_LABELS = ["run_id", "logged_at", "rating_kind", "algorithm", "leave_one_out"]


def log_rating_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each rating-model search with its lowest-RMSE trial and return the new training log entries."""
    tables = Tables(spark, data_dir)
    entries = bookkeeping.log_rating_searches(
        tables.search_trials, _copy_training_log(tables)
    )
    best_trial_columns = [
        "best_trial",
        "params",
        "tuning_score",
        F.col("fit_seconds").alias("best_trial_fit_seconds"),
    ]
    return entries.select(
        *_SEARCH_LABELS, "search_kind", "n_trials", *best_trial_columns
    )


def log_ranking_runs(
    spark: SparkSession, data_dir: str, metric: str = "precision"
) -> DataFrame:
    """Log each ranking search with its best trial on held-out data and return the new training log entries."""
    tables = Tables(spark, data_dir)
    entries = bookkeeping.log_ranking_searches(
        tables.search_trials, _copy_training_log(tables), metric
    )
    return entries.select(
        *_SEARCH_LABELS,
        "n_trials",
        "best_trial",
        "params",
        "tuning_metric",
        "tuning_score"
    )


def log_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the five summary metrics of each non-leave-one-out run with offer lists and return the new entries."""
    tables = Tables(spark, data_dir)
    log = RunLogs(spark, new_scratch_folder(spark, "logs")).evaluation
    log.replace(tables.evaluation_log)
    offer_lists = get_offer_lists(tables.offer_lists, leave_one_out=False)
    entries = bookkeeping.log_list_evaluations(
        offer_lists,
        tables.ratings,
        tables.training_log,
        log,
        tables.path("offer_lists"),
    )
    return entries.select(
        "run_id",
        "logged_at",
        "algorithm",
        "hit_customers",
        "eligible_customers",
        *schemas.SUMMARY_METRICS
    )


def read_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training and evaluation log metrics as numbers, flagging absent or unreadable values."""
    tables = Tables(spark, data_dir)
    audits = {
        "training": comparison.audit_figures(
            tables.training_log, schemas.TRAINING_METRICS
        ),
        "evaluation": comparison.audit_figures(
            tables.evaluation_log, schemas.EVALUATION_METRICS
        ),
    }
    return union_with_label("log_name", audits)


def best_algorithm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the algorithm with the lowest cross-validated RMSE for each stored study and rating kind."""
    return best_algorithms(Tables(spark, data_dir).cv_results)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by hit rate within each model family."""
    ranked = comparison.leaderboard(Tables(spark, data_dir).evaluation_log)
    return ranked.select(
        "entry_id", "family", "rank", *ranked.drop("entry_id", "family", "rank").columns
    )


def metric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max of each metric per model family and rating kind."""
    return comparison.metric_ranges(Tables(spark, data_dir).evaluation_log)


def extreme_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model family's best runs for every metric and its worst runs by hit rate."""
    extremes = comparison.extreme_runs(Tables(spark, data_dir).evaluation_log)
    return extremes.select(
        "metric",
        "extreme",
        "entry_id",
        "family",
        "run_id",
        "algorithm",
        "rating_kind",
        "metric_basis",
        "value",
    )


def run_details(
    spark: SparkSession,
    data_dir: str,
    families: Collection[str] | None = None,
    algorithms: Collection[str] | None = None,
    rating_kinds: Collection[str] | None = (QUANTITY, FREQUENCY2),
    leave_one_out: bool | None = False,
) -> DataFrame:
    """Join each evaluation that matches the filters to its training log entry; None disables a filter."""
    tables = Tables(spark, data_dir)
    filtered_runs = comparison.filter_runs(
        tables.evaluation_log, families, algorithms, rating_kinds, leave_one_out
    )
    return comparison.run_details(filtered_runs, tables.training_log)


def holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each algorithm's leave-one-out runs by their hit rate on the held-out product."""
    return comparison.holdout_comparison(Tables(spark, data_dir).evaluation_log)


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best runs of each model family with their parameters."""
    return bookkeeping.compare_families(spark, data_dir)


def _copy_training_log(tables: Tables) -> RunLog:
    log = RunLogs(tables.spark, new_scratch_folder(tables.spark, "logs")).training
    log.replace(tables.training_log)
    return log
