"""DuckDB SQL reference implementations of the baseline queries in ``fitting``."""

from basketrec.queries.shared_sql import (
    UNSEEN_CANDIDATES,
    baseline,
    baseline_estimates,
    train_test_ctes,
)

_FITTED = f"WITH {train_test_ctes()}, {baseline()}"

BASELINE_BIASES = f"""{_FITTED}
SELECT 'customer' AS entity, customer_id AS id, n_ratings, bias, mu AS global_mean FROM bu10 JOIN scale USING (fit)
UNION ALL SELECT 'product', product_id, n_ratings, bias, mu FROM bi10 JOIN scale USING (fit)"""

UNSEEN_ESTIMATES = f"""{_FITTED}
SELECT customer_id, product_id, mu AS actual, estimate FROM ({baseline_estimates(UNSEEN_CANDIDATES)})"""

HOLDOUT_ESTIMATES = f"""{_FITTED}
SELECT customer_id, product_id, rating AS actual, estimate, is_known
FROM ({baseline_estimates("SELECT 0 AS fit, * FROM test")})"""

HOLDOUT_ERRORS = f"""
WITH {baseline("SELECT rating_kind AS fit, 15 AS reg_u, 10 AS reg_i, * FROM ratings WHERE split = 'train'")}
SELECT rating_kind, count(*) AS n_test, count(*) FILTER (NOT is_known) AS n_unknown,
    sqrt(avg(pow(estimate - rating, 2))) AS rmse, avg(abs(estimate - rating)) AS mae
FROM ({baseline_estimates("SELECT rating_kind AS fit, * FROM ratings WHERE split = 'test'")}) GROUP BY rating_kind"""
