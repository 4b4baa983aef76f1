"""Brute-force DuckDB reference SQL for the ``stored_model`` queries, intended for small tables."""

from basketrec.queries.shared_sql import (
    round_half_even_sql,
    train_test_ctes,
    top_five_query,
)

_SCORES = f"""{train_test_ctes()},
scores AS MATERIALIZED (
    SELECT customer_id, product.product_id AS product_id,
        bias + product.bias + list_dot_product(factors, product.factors) AS score
    FROM (SELECT *, unnest((SELECT list(product_factors) FROM product_factors)) AS product FROM customer_factors)
)"""

_RANKING_METRICS = f"""{_SCORES},
placed AS (
    SELECT customer_id, coalesce(rating > 0, false) AS liked, round(score, 9) AS level,
        row_number() OVER (PARTITION BY customer_id ORDER BY level DESC, product_id) AS place
    FROM scores LEFT JOIN test USING (customer_id, product_id)
),
top AS (
    SELECT customer_id, count(*) AS n_positives, count(*) FILTER (place <= 5) AS n_matches,
        n_matches / 5 AS precision_at_k, n_matches / n_positives AS recall_at_k
    FROM placed WHERE liked GROUP BY customer_id
),
duels AS (
    SELECT customer_id, count(DISTINCT p.place) AS n_positives, count(DISTINCT o.place) AS n_others,
        avg((1 + sign(p.level - o.level)) / 2) AS auc
    FROM placed p JOIN placed o USING (customer_id) WHERE p.liked AND NOT o.liked GROUP BY customer_id
)"""

FACTOR_LISTS = f"""
WITH {_SCORES}
SELECT customer_id, rank, product_id, score
FROM ({top_five_query("FROM scores ANTI JOIN train USING (customer_id, product_id)")})"""

PRECISION_RECALL = f"WITH {_RANKING_METRICS} SELECT * FROM top"

AUC = f"WITH {_RANKING_METRICS} SELECT * FROM duels"

MEAN_RANKING_METRICS = f"""
WITH {_RANKING_METRICS}
SELECT count(*) AS n_customers, avg(auc) AS auc, avg(precision_at_k) AS precision, avg(recall_at_k) AS recall
FROM top LEFT JOIN duels USING (customer_id)"""

METRIC_DISTRIBUTION = f"""
WITH {_RANKING_METRICS}
SELECT metric, {round_half_even_sql("share * 100", 0)}::INT AS pct, count(*) AS n_customers
FROM (SELECT unnest(['precision', 'recall']) AS metric, unnest([precision_at_k, recall_at_k]) AS share FROM top)
GROUP BY ALL"""
