"""DuckDB reference SQL for the queries in ``preparation``."""

from basketrec.queries.shared_sql import (
    HAS_UNITS,
    IS_COMPLETE,
    IS_NON_PRODUCT,
    IS_POSITIVE,
    SPLIT,
    round_half_even_sql,
    train_test_ctes,
)

STAGES = f"""
dated AS (SELECT *, {SPLIT} AS split FROM invoice_lines WHERE delivered_at IS NOT NULL),
positive AS (SELECT * FROM dated WHERE {IS_COMPLETE} AND {IS_POSITIVE}),
real_products AS (SELECT * FROM positive WHERE NOT {IS_NON_PRODUCT}),
unified_ids AS (
    SELECT * REPLACE (CASE WHEN product_name IS NULL THEN product_id ELSE first_value(product_id)
        OVER (PARTITION BY product_name ORDER BY delivered_at DESC, product_id DESC) END AS product_id)
    FROM real_products
),
merged AS MATERIALIZED (
    SELECT * REPLACE (sum(quantity) OVER (PARTITION BY invoice_id, product_id) AS quantity) FROM unified_ids
    QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id ORDER BY line_id) = 1
),
active AS (SELECT * FROM merged QUALIFY count(DISTINCT invoice_id) OVER (PARTITION BY split, customer_id) >= 10),
shared_customers AS (SELECT * FROM active QUALIFY count(DISTINCT split) OVER (PARTITION BY customer_id) = 2),
shared_products AS MATERIALIZED (
    SELECT * FROM shared_customers QUALIFY count(DISTINCT split) OVER (PARTITION BY product_id) = 2
)"""


def _bias_ratings_query(source: str) -> str:
    return f"""
    SELECT replace(rating_kind, 'frequency', 'bias') AS rating_kind, split, customer_id, product_id,
        mean / 1000 AS product_mean, (own - mean) / 1000 AS signed_rating, abs(own - mean) / 1000 AS rating
    FROM (
        SELECT *, total // n + (2 * (total % n) > n OR (2 * (total % n) = n AND (total // n) % 2 = 1))::INT AS mean
        FROM (
            SELECT *, 10 * round(rating * 100)::BIGINT AS own,
                sum(own) OVER product AS total, count(*) OVER product AS n
            FROM {source} WHERE rating_kind IN ('frequency1', 'frequency2')
            WINDOW product AS (PARTITION BY rating_kind, split, product_id)
        )
    )"""


PREPARED = f"""{STAGES},
plain AS MATERIALIZED (
    SELECT unnest(['quantity', 'frequency1', 'frequency2']) AS rating_kind, split, customer_id, product_id,
        unnest([units, {round_half_even_sql("n_lines / n_invoices")}, {round_half_even_sql("n_lines / n_quantities")}]) AS rating
    FROM (
        SELECT split, customer_id, product_id, sum(quantity) AS units, count(*) AS n_lines
        FROM shared_products GROUP BY ALL
    )
    JOIN (
        SELECT split, customer_id, count(DISTINCT invoice_id) AS n_invoices, count(DISTINCT quantity) AS n_quantities
        FROM shared_products GROUP BY ALL
    ) USING (split, customer_id)
),
prepared AS (
    SELECT * FROM plain UNION ALL SELECT rating_kind, split, customer_id, product_id, rating FROM ({_bias_ratings_query("plain")})
)"""

DIMENSIONS = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, {entity}_id AS id, min({entity}_name) AS name, count(*) AS source_rows,
        count(DISTINCT {entity}_name) AS distinct_names
    FROM {entity}s GROUP BY {entity}_id""" for entity in ("product", "customer"))

CLEANED_LINES = f"WITH {STAGES} SELECT * EXCLUDE (split) FROM merged"

ALIGNED_LINES = f"""
WITH {STAGES} SELECT invoice_id, product_id, split, customer_id, delivered_at, quantity FROM shared_products"""

FUNNEL = f"WITH {STAGES}" + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{split}' AS split, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
        count(DISTINCT product_id) AS n_products, count(DISTINCT invoice_id) AS n_invoices,
        min(delivered_at) AS first_at, max(delivered_at) AS last_at
    FROM {stage} WHERE {stage}.split = '{split}'"""
    for stage in "dated positive real_products unified_ids merged active shared_customers shared_products".split()
    for split in ("train", "test")
)

PREPARED_RATINGS = f"WITH {PREPARED} SELECT * FROM prepared"

UNIT_SHARES = f"""
SELECT *, {round_half_even_sql("units / customer_units")} AS rating
FROM (
    SELECT split, customer_id, product_id, sum(quantity) AS units,
        sum(sum(quantity)) OVER (PARTITION BY split, customer_id) AS customer_units
    FROM (SELECT *, {SPLIT} AS split FROM invoice_lines WHERE {IS_COMPLETE} AND {HAS_UNITS})
    GROUP BY split, customer_id, product_id
)"""

SCALED_FREQUENCIES = """
SELECT split, customer_id, product_id, rating,
    min(rating) FILTER (split = 'train') OVER () AS scale_min, max(rating) FILTER (split = 'train') OVER () AS scale_max
FROM ratings WHERE rating_kind = 'frequency1'"""

BIAS_RATINGS = _bias_ratings_query("ratings")

MERGED_PURCHASES = f"""
WITH {train_test_ctes()},
batch AS (
    SELECT customer_id, product_id, sum(quantity) AS added FROM invoice_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND {HAS_UNITS} GROUP BY ALL
)
SELECT customer_id, product_id, train.rating AS old_rating, coalesce(train.rating, 0) + coalesce(added, 0) AS rating,
    CASE WHEN train.rating IS NULL THEN 'inserted' WHEN added IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM train FULL JOIN batch USING (customer_id, product_id)"""
