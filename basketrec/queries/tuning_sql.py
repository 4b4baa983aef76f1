"""Brute-force DuckDB reference SQL for the deterministic searches in ``tuning``, intended for small tables."""

from basketrec.queries.neighbourhoods_sql import (
    DEVIATIONS,
    PROFILES,
    SIMILARITIES,
    neighbour_estimates,
    slope_one_estimates,
)
from basketrec.queries.shared_sql import (
    baseline,
    baseline_estimates,
    fold,
    train_test_ctes,
)


def _fold_ctes(n_folds: int) -> str:
    return f"""{train_test_ctes()},
folded AS MATERIALIZED (
    SELECT *, {fold(n_folds)} = fit AS held_out FROM (SELECT *, unnest(range({n_folds})) AS fit FROM train)
)"""


def _mean_errors_query(estimates_sql: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, avg(test_rmse) AS test_rmse, avg(test_mae) AS test_mae, avg(train_rmse) AS train_rmse
    FROM (
        SELECT {group_keys}, sqrt(avg(pow(estimate - rating, 2)) FILTER (held_out)) AS test_rmse,
            avg(abs(estimate - rating)) FILTER (held_out) AS test_mae,
            sqrt(avg(pow(estimate - rating, 2)) FILTER (NOT held_out)) AS train_rmse
        FROM ({estimates_sql}) GROUP BY {group_keys}, fit HAVING bool_or(held_out)
    ) GROUP BY {group_keys}"""


def baseline_grid_query(n_folds: int) -> str:
    estimates_sql = " UNION ALL ".join(
        f"SELECT {n_iters} AS sweeps, * FROM ({baseline_estimates('FROM tried', n_iters)})"
        for n_iters in (5, 10)
    )
    return f"""
WITH {_fold_ctes(n_folds)},
tried AS MATERIALIZED (
    SELECT * REPLACE (fit * 10000 + reg_u * 100 + reg_i AS fit)
    FROM (SELECT *, unnest([5, 10, 15]) AS reg_i FROM (SELECT *, unnest([10, 12, 15]) AS reg_u FROM folded))
), {baseline("FROM tried WHERE NOT held_out")}
SELECT *, row_number() OVER (ORDER BY round(test_rmse, 9), sweeps, reg_u, reg_i)::INT AS rank
FROM ({_mean_errors_query(estimates_sql, "sweeps, reg_u, reg_i")})"""


BASELINE_GRID = baseline_grid_query(3)

_KNN_ESTIMATES = " UNION ALL ".join(
    f"""
    SELECT {k} AS k, '{similarity}' AS similarity, {min_support} AS min_support, fit, held_out, rating, knn_basic AS estimate
    FROM ({neighbour_estimates("FROM folded WHERE held_out", similarity, k, min_support)})"""
    for k in (10, 15, 20)
    for similarity in ("msd", "cosine", "pearson")
    for min_support in (1, 5)
)

KNN_GRID = f"""
WITH {_fold_ctes(3)}, {baseline("SELECT 15 AS reg_u, 10 AS reg_i, * FROM folded WHERE NOT held_out")},
{SIMILARITIES}, {PROFILES}
SELECT k, similarity, min_support, test_rmse,
    row_number() OVER (ORDER BY round(test_rmse, 9), k, similarity, min_support)::INT AS rank
FROM ({_mean_errors_query(_KNN_ESTIMATES, "k, similarity, min_support")})"""

_DETERMINISTIC_ESTIMATES = f"""
    SELECT 'baseline_als' AS algorithm, fit, held_out, rating, estimate FROM ({baseline_estimates("FROM folded")})
    UNION ALL SELECT 'slope_one', fit, held_out, rating, estimate FROM ({slope_one_estimates("FROM folded")})
    UNION ALL SELECT unnest(['knn_basic', 'knn_means', 'knn_zscore', 'knn_baseline']), fit, held_out, rating,
        least(greatest(unnest([knn_basic, knn_means, knn_zscore, knn_baseline]), lo), hi)
    FROM ({neighbour_estimates("FROM folded")})"""

# Cross-validation errors for the six deterministic algorithms in the comparison.
DETERMINISTIC_ALGORITHM_ERRORS = f"""
WITH {_fold_ctes(5)}, {baseline("SELECT 15 AS reg_u, 10 AS reg_i, * FROM folded WHERE NOT held_out")},
{SIMILARITIES}, {PROFILES}, {DEVIATIONS}
SELECT algorithm, round(test_rmse, 3) AS test_rmse, round(train_rmse, 3) AS train_rmse
FROM ({_mean_errors_query(_DETERMINISTIC_ESTIMATES, "algorithm")})"""
