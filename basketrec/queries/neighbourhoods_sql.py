"""DuckDB reference SQL for the queries in ``neighbourhoods``. Uses brute force and is intended for small tables."""

from basketrec.queries.shared_sql import (
    UNSEEN_CANDIDATES,
    baseline,
    baseline_estimates,
    train_test_ctes,
    top_five_query,
)

# Pairwise similarities per fit for customers with at least one product in common, including self-pairs.
SIMILARITIES = """
similarities AS MATERIALIZED (
    SELECT fit, x.customer_id, y.customer_id AS neighbour_id, count(*) AS n_shared,
        1 / (1 + avg(pow(x.rating - y.rating, 2))) AS msd,
        coalesce(sum(x.rating * y.rating) / nullif(sqrt(sum(x.rating ^ 2) * sum(y.rating ^ 2)), 0), 0) AS cosine,
        CASE WHEN min(x.rating) < max(x.rating) AND min(y.rating) < max(y.rating) THEN corr(x.rating, y.rating)
            ELSE 0 END AS pearson
    FROM fitted x JOIN fitted y USING (fit, product_id) GROUP BY fit, x.customer_id, y.customer_id
)"""

PROFILES = """
profiles AS (
    SELECT fit, customer_id, avg(rating) AS m,
        CASE WHEN min(rating) < max(rating) THEN stddev_pop(rating) ELSE any_value(overall) END AS sigma
    FROM (SELECT *, stddev_pop(rating) OVER (PARTITION BY fit) AS overall FROM fitted) GROUP BY fit, customer_id
)"""

DEVIATIONS = """
deviations AS (
    SELECT fit, i.product_id, j.product_id AS other_id, avg(i.rating - j.rating) AS deviation
    FROM fitted i JOIN fitted j USING (fit, customer_id) GROUP BY ALL
)"""

_TABLES = (
    f"WITH {train_test_ctes()}, {baseline()}, {SIMILARITIES}, {PROFILES}, {DEVIATIONS}"
)
_TEST_PAIRS = "SELECT 0 AS fit, customer_id, product_id, rating AS actual FROM test"


def neighbour_estimates(
    pairs_query: str, measure: str = "msd", k: int = 40, min_support: int = 1
) -> str:
    """Build a query that adds ``n_neighbours`` and the four KNN models' unclipped scores to ``pairs_query``."""
    return f"""
    SELECT wanted.* EXCLUDE (score, estimate), lo, hi, coalesce(n, 0)::INT AS n_neighbours,
        coalesce(plain, wanted.mu) AS knn_basic,
        CASE WHEN is_known THEN m + coalesce(centred, 0) ELSE wanted.mu END AS knn_means,
        CASE WHEN is_known THEN m + coalesce(sigma * standard, 0) ELSE wanted.mu END AS knn_zscore,
        score + coalesce(residual, 0) AS knn_baseline
    FROM ({baseline_estimates(pairs_query)}) wanted JOIN scale USING (fit) LEFT JOIN profiles USING (fit, customer_id)
    LEFT JOIN (
        SELECT fit, customer_id, product_id, count(*) AS n, sum(s * r) / sum(s) AS plain,
            sum(s * (r - m)) / sum(s) AS centred, sum(s * (r - m) / nullif(sigma, 0)) / sum(s) AS standard,
            sum(s * (r - score)) / sum(s) AS residual
        FROM (
            SELECT fit, p.customer_id, product_id, {measure} AS s, rater.r, rater.m, rater.sigma, rater.score
            FROM ({pairs_query}) p
            JOIN (
                SELECT fit, customer_id AS neighbour_id, product_id, rating AS r, m, sigma, score
                FROM ({baseline_estimates("FROM fitted")}) JOIN profiles USING (fit, customer_id)
            ) rater USING (fit, product_id)
            JOIN similarities USING (fit, customer_id, neighbour_id)
            WHERE n_shared >= {min_support} AND round(s, 9) > 0
            QUALIFY row_number()
                OVER (PARTITION BY fit, p.customer_id, product_id ORDER BY round(s, 9) DESC, neighbour_id) <= {k}
        ) GROUP BY fit, customer_id, product_id
    ) USING (fit, customer_id, product_id)"""


def slope_one_estimates(pairs_query: str) -> str:
    """Build a query that adds ``n_products`` and the Slope One ``score`` and ``estimate`` to ``pairs_query``."""
    return f"""
    SELECT *, least(greatest(score, lo), hi) AS estimate FROM (
        SELECT wanted.* EXCLUDE (score, estimate), lo, hi, coalesce(n, 0)::INT AS n_products,
            CASE WHEN is_known THEN m + coalesce(shift, 0) ELSE wanted.mu END AS score
        FROM ({baseline_estimates(pairs_query)}) wanted JOIN scale USING (fit) LEFT JOIN profiles USING (fit, customer_id)
        LEFT JOIN (
            SELECT fit, customer_id, product_id, count(*) AS n, avg(deviation) AS shift
            FROM (SELECT fit, customer_id, product_id AS other_id FROM fitted) JOIN deviations USING (fit, other_id)
            GROUP BY ALL
        ) USING (fit, customer_id, product_id)
    )"""


def _nearest(measure: str, min_support: int) -> str:
    return f"""{_TABLES}
    SELECT customer_id,
        row_number() OVER (PARTITION BY customer_id ORDER BY round({measure}, 9) DESC, neighbour_id)::INT AS rank,
        neighbour_id, n_shared, {measure} AS similarity
    FROM similarities WHERE customer_id <> neighbour_id AND n_shared >= {min_support} AND round({measure}, 9) > 0
    QUALIFY rank <= 40"""


def _test_estimates(score_column: str, extra_columns: str = "") -> str:
    return f"""{_TABLES}
    SELECT customer_id, product_id, actual, least(greatest({score_column}, lo), hi) AS estimate, n_neighbours{extra_columns}
    FROM ({neighbour_estimates(_TEST_PAIRS)})"""


NEAREST_BY_MSD = _nearest("msd", 1)
NEAREST_BY_COSINE = _nearest("cosine", 5)
NEAREST_BY_PEARSON = _nearest("pearson", 1)

KNN_BASIC_ESTIMATES = _test_estimates(
    "knn_basic", ", n_neighbours = 0 AS was_impossible"
)
KNN_MEANS_ESTIMATES = _test_estimates("knn_means", ", NOT is_known AS was_impossible")
KNN_ZSCORE_ESTIMATES = _test_estimates("knn_zscore", ", NOT is_known AS was_impossible")
KNN_BASELINE_ESTIMATES = _test_estimates("knn_baseline")

KNN_LISTS = f"""{_TABLES}
SELECT customer_id, rank, product_id, score, n_neighbours
FROM ({top_five_query(f"SELECT *, knn_basic AS score FROM ({neighbour_estimates(UNSEEN_CANDIDATES)})")})"""

SLOPE_ONE_ESTIMATES = f"""{_TABLES}
SELECT customer_id, product_id, actual, estimate, n_products, NOT is_known AS was_impossible
FROM ({slope_one_estimates(_TEST_PAIRS)})"""

SLOPE_ONE_LISTS = f"""{_TABLES}
SELECT customer_id, rank, product_id, estimate FROM ({top_five_query(slope_one_estimates(UNSEEN_CANDIDATES))})"""
