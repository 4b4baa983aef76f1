"""DuckDB reference SQL for the deterministic jobs in ``runs``."""

from basketrec.queries.preparation_sql import PREPARED
from basketrec.queries.shared_sql import (
    TOP_RATED_PRODUCTS,
    NAME_LOOKUPS,
    UNSEEN_CANDIDATES,
    baseline,
    baseline_estimates,
    train_test_ctes,
    top_five_query,
)


def named_baseline_lists(
    ctes: str, n_epochs: int = 10, reg_u: int = 15, reg_i: int = 10
) -> str:
    return f"""
    WITH {ctes}, {NAME_LOOKUPS}, {baseline(f"SELECT 0 AS fit, {reg_u} AS reg_u, {reg_i} AS reg_i, * FROM train")}
    SELECT customer_id, rank, customer_name, product_id, product_name, estimate
    FROM ({top_five_query(baseline_estimates(UNSEEN_CANDIDATES, n_epochs))})
    LEFT JOIN customer_names USING (customer_id) LEFT JOIN product_names USING (product_id)"""


LISTS_FROM_TRANSACTIONS = named_baseline_lists(
    f"{PREPARED}, {train_test_ctes(source='prepared')}"
)

BASELINE_HOLDOUT_LISTS = f"""
WITH {train_test_ctes()}, {TOP_RATED_PRODUCTS},
remaining AS (FROM train ANTI JOIN favourites USING (customer_id, product_id)),
{baseline("SELECT 0 AS fit, 15 AS reg_u, 10 AS reg_i, * FROM remaining")},
lists AS (
    SELECT customer_id, list(product_id ORDER BY rank) AS listed
    FROM ({top_five_query(baseline_estimates(UNSEEN_CANDIDATES))}) GROUP BY ALL
)
SELECT customer_id, product_id AS held_out_id, coalesce(listed, []) AS product_ids,
    list_contains(product_ids, product_id) AS found
FROM favourites SEMI JOIN fitted USING (customer_id) LEFT JOIN lists USING (customer_id)"""
