"""DuckDB reference SQL for the queries in ``run_logs``. New log entries omit the ``logged_at`` timestamp."""

from basketrec.queries.evaluation_sql import HIT_RATES, LIST_SIZE_SWEEP, diversity_query
from basketrec.queries.shared_sql import (
    parse_metric_sql,
    round_half_even_sql,
    nan_to_null,
)

_METRICS = ["precision_at_n", "recall_at_n", "hit_rate", "list_uniqueness", "coverage"]
_FIELDS = {
    "training": ["n_trials", "tuning_score", "tuning_seconds", "fit_seconds"],
    "evaluation": [*_METRICS, "loo_rate", "eval_seconds"],
}

_LATEST_TRAINING_ENTRIES = "trained AS (SELECT * FROM training_log QUALIFY entry_id = max(entry_id) OVER (PARTITION BY run_id))"
_RUNS = f"""
runs AS (
    SELECT entry_id, run_id, family, algorithm, rating_kind, metric_basis,
        {", ".join(f"{parse_metric_sql(name)} AS {name}" for name in _METRICS)}
    FROM evaluation_log WHERE NOT leave_one_out
),
by_metric AS (SELECT *, unnest({_METRICS}) AS metric, unnest([{", ".join(_METRICS)}]) AS value FROM runs)"""


def _best_trials_query(family: str, metric: str, sort_direction: str) -> str:
    return f"""
    SELECT *, trial AS best_trial, count(DISTINCT trial) OVER (PARTITION BY run_id) AS n_trials,
        {nan_to_null(metric)} AS score
    FROM search_trials ANTI JOIN training_log USING (run_id) WHERE family = '{family}'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY score {sort_direction} NULLS LAST, trial) = 1"""


RATING_SEARCH_ENTRIES = f"""
SELECT run_id, rating_kind, algorithm, leave_one_out, search_kind, n_trials, best_trial, params, score AS tuning_score,
    {nan_to_null("fit_seconds")} AS best_trial_fit_seconds
FROM ({_best_trials_query("rating", "test_rmse", "ASC")})"""

RANKING_SEARCH_ENTRIES = f"""
SELECT run_id, rating_kind, algorithm, leave_one_out, n_trials, best_trial, params, 'precision' AS tuning_metric,
    {round_half_even_sql("score")} AS tuning_score
FROM ({_best_trials_query("ranking", "test_precision", "DESC")})"""

EVALUATION_ENTRIES = f"""
WITH {_LATEST_TRAINING_ENTRIES}
SELECT run_id, algorithm, hit_customers, hits.eligible_customers, precision_at_n, recall_at_n, hit_rate,
    list_uniqueness, coverage
FROM ({HIT_RATES}) hits JOIN ({LIST_SIZE_SWEEP}) USING (run_id) JOIN ({diversity_query("NOT leave_one_out")}) USING (run_id)
LEFT JOIN trained USING (run_id) WHERE threshold = 1 AND n = 5"""

LOGGED_METRICS = " UNION ALL ".join(f"""
    SELECT '{log_name}' AS log_name, entry_id, '{field}' AS field, run_id, {parse_metric_sql(field)} AS value,
        CASE WHEN value IS NOT NULL THEN 'ok' WHEN coalesce({field}, '-') = '-' THEN 'absent'
            ELSE 'unreadable' END AS status
    FROM {log_name}_log""" for log_name, fields in _FIELDS.items() for field in fields)

BEST_ALGORITHMS = """
SELECT study_id, rating_kind, algorithm, test_rmse, train_rmse,
    count(DISTINCT algorithm) OVER (PARTITION BY study_id, rating_kind) AS n_candidates
FROM cv_results
WHERE isfinite(test_rmse) AND (test_rmse = 0 AND train_rmse = 0 AND fit_seconds = 0 AND test_seconds = 0) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY study_id, rating_kind ORDER BY test_rmse, algorithm) = 1"""

LEADERBOARD = f"""
WITH {_RUNS}
SELECT entry_id, family, row_number() OVER (PARTITION BY family ORDER BY hit_rate DESC NULLS LAST, entry_id) AS rank,
    * EXCLUDE (entry_id, family)
FROM runs"""

METRIC_RANGES = f"""
WITH {_RUNS}
SELECT family, rating_kind, metric_basis, metric, count(value) AS n_values,
    min(value) AS min_value, max(value) AS max_value
FROM by_metric GROUP BY ALL"""

EXTREME_RUNS = f"""
WITH {_RUNS}
SELECT metric, extreme, entry_id, family, run_id, algorithm, rating_kind, metric_basis, value
FROM (SELECT *, unnest(['best', 'worst']) AS extreme FROM by_metric) WHERE extreme = 'best' OR metric = 'hit_rate'
WINDOW rivals AS (PARTITION BY family, metric)
QUALIFY value = CASE extreme WHEN 'best' THEN max(value) OVER rivals ELSE min(value) OVER rivals END"""

RUN_DETAILS = f"""
WITH {_RUNS}, {_LATEST_TRAINING_ENTRIES}
SELECT runs.entry_id, run_id, runs.family, runs.algorithm, runs.rating_kind, hit_rate,
    trained.entry_id AS training_entry_id, nullif(search_kind, '-') AS search_kind, nullif(params, '-') AS params,
    nullif(tuning_metric, '-') AS tuning_metric, {parse_metric_sql("tuning_score")} AS tuning_score,
    {parse_metric_sql("fit_seconds")} AS fit_seconds
FROM runs LEFT JOIN trained USING (run_id) WHERE runs.rating_kind IN ('quantity', 'frequency2')"""

HOLDOUT_COMPARISON = f"""
SELECT *, row_number() OVER (PARTITION BY algorithm ORDER BY loo_rate DESC NULLS LAST, run_id) AS rank
FROM (
    SELECT run_id, algorithm, rating_kind, {parse_metric_sql("hit_rate")} AS hit_rate, {parse_metric_sql("loo_rate")} AS loo_rate
    FROM evaluation_log WHERE leave_one_out QUALIFY entry_id = max(entry_id) OVER (PARTITION BY run_id)
)"""

BEST_RUNS_PER_FAMILY = f"""
WITH {_RUNS}, {_LATEST_TRAINING_ENTRIES}
SELECT runs.*, nullif(params, '-') AS params, hit_rate = max(hit_rate) OVER () AS overall_best
FROM runs LEFT JOIN trained USING (run_id) QUALIFY hit_rate = max(hit_rate) OVER (PARTITION BY runs.family)"""
