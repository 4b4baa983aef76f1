"""DuckDB reference SQL for the queries in ``matrices``."""

from basketrec.queries.shared_sql import (
    TOP_RATED_PRODUCTS,
    NAME_LOOKUPS,
    round_half_even_sql,
    train_test_ctes,
)

_POSITIONS = ",".join(f"""
{entity}_positions AS (
    SELECT {entity}_id, row_number() OVER (ORDER BY {entity}_id) - 1 AS {entity}_idx FROM train GROUP BY {entity}_id
)""" for entity in ("customer", "product"))
_CELLS = """
cells AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT product_id) FROM train)) AS product_id
    FROM train GROUP BY customer_id
)"""

MATRIX_SUMMARY = f"""
SELECT rating_kind, split, count(*) AS n_ratings, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT product_id) AS n_products, {round_half_even_sql("1 - n_ratings / (n_customers * n_products)")} AS sparsity,
    min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM ratings GROUP BY rating_kind, split"""

DENSE_ROWS = f"""
WITH {train_test_ctes()}, {_CELLS}
SELECT customer_id, count(rating) AS n_known, list(coalesce(rating, 0) ORDER BY product_id) AS cells
FROM cells LEFT JOIN train USING (customer_id, product_id) GROUP BY customer_id"""

UNSEEN_PAIRS = f"WITH {train_test_ctes()}, {_CELLS} SELECT * FROM cells ANTI JOIN train USING (customer_id, product_id)"

NAMED_INTERACTIONS = f"""
WITH {train_test_ctes()}, {NAME_LOOKUPS}
SELECT customer_name, product_name, avg(rating) AS rating, count(*) AS n_ratings
FROM train JOIN customer_names USING (customer_id) JOIN product_names USING (product_id)
WHERE customer_name IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL"""

DENSE_INDEX = f"""
WITH {train_test_ctes()}, {_POSITIONS}
SELECT 'customer' AS entity, customer_id AS id, customer_idx AS idx FROM customer_positions
UNION ALL SELECT 'product', * FROM product_positions"""

SPARSE_ROWS = f"""
WITH {train_test_ctes("frequency1")}, {_POSITIONS},
known AS (
    SELECT split, customer_id, list(product_idx ORDER BY product_idx) AS places,
        list(rating ORDER BY product_idx) AS given
    FROM ratings JOIN product_positions USING (product_id) WHERE rating_kind = 'frequency1' AND rating <> 0 GROUP BY ALL
)
SELECT split, customer_id, customer_idx, coalesce(places, []) AS product_idx, coalesce(given, []) AS rating_values
FROM (SELECT *, unnest(['train', 'test']) AS split FROM customer_positions)
LEFT JOIN known USING (split, customer_id)"""

HOLDOUT_AUDIT = f"""
WITH {train_test_ctes()}, {TOP_RATED_PRODUCTS}, {NAME_LOOKUPS}
SELECT customer_id, product_id, source, customer_name, product_name, rating,
    rating = max(rating) OVER (PARTITION BY customer_id) AS is_max
FROM (SELECT *, 'train' AS source FROM train UNION ALL SELECT *, 'held_out' FROM favourites)
LEFT JOIN customer_names USING (customer_id) LEFT JOIN product_names USING (product_id)"""
