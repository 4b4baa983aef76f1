"""DuckDB SQL reference implementations of the ``evaluation`` queries."""

from basketrec.queries.shared_sql import (
    CUTOFF,
    TOP_RATED_PRODUCTS,
    HAS_UNITS,
    IS_COMPLETE,
    NAME_LOOKUPS,
    round_half_even_sql,
    train_test_ctes,
)


def _list_ctes(condition: str = "true") -> str:
    return f"""
entries AS (SELECT * FROM offer_lists WHERE list_rank <= 5 AND {condition}),
lists AS (SELECT run_id, customer_id, list(product_id ORDER BY list_rank) AS product_ids FROM entries GROUP BY ALL)"""


_BASKETS = f"""{train_test_ctes()},
baskets AS (
    SELECT customer_id, list(product_id ORDER BY product_id) FILTER (train.rating IS NOT NULL) AS earlier,
        list(product_id ORDER BY product_id) FILTER (test.rating IS NOT NULL) AS later,
        list(product_id ORDER BY product_id) FILTER (train.rating IS NULL) AS tried
    FROM train FULL JOIN test USING (customer_id, product_id) GROUP BY customer_id
)"""

_REPORT = f"""{_BASKETS}, {NAME_LOOKUPS}, {_list_ctes("NOT leave_one_out")},
report AS (
    SELECT run_id, customer_id, customer_name, product_ids AS recommended, coalesce(earlier, []) AS prior,
        coalesce(later, []) AS will_buy, list_sort(list_intersect(recommended, will_buy)) AS hits,
        list_sort(list_intersect(recommended, prior)) AS prior_recommended, coalesce(tried, []) AS new_products,
        len(hits) AS n_hits, len(prior_recommended) AS n_prior_recommended, len(new_products) AS n_new
    FROM lists LEFT JOIN baskets USING (customer_id) LEFT JOIN customer_names USING (customer_id)
)"""

_HOLDOUT_OUTCOMES = f"""{train_test_ctes()}, {TOP_RATED_PRODUCTS}, {_list_ctes("leave_one_out")},
finds AS (
    SELECT run_id, customer_id, coalesce(list_contains(product_ids, product_id), false) AS found
    FROM lists LEFT JOIN favourites USING (customer_id)
)"""


def _popularity_query(relation: str, count_alias: str) -> str:
    return f"""
    SELECT run_id, product_id, product_name, count(DISTINCT customer_id) AS {count_alias},
        row_number() OVER (PARTITION BY run_id ORDER BY {count_alias} DESC, product_id)::INT AS rank
    FROM {relation} LEFT JOIN product_names USING (product_id) GROUP BY run_id, product_id, product_name"""


def diversity_query(condition: str) -> str:
    return f"""
    WITH {train_test_ctes()}, {_list_ctes(condition)},
    counted AS (
        SELECT run_id, count(DISTINCT product_ids) AS distinct_lists,
            list_unique(flatten(list(product_ids)))::BIGINT AS listed_products,
            distinct_lists / (SELECT nullif(count(DISTINCT customer_id), 0) FROM train) AS personal,
            listed_products / (SELECT nullif(count(DISTINCT product_id), 0) FROM train) AS covered
        FROM lists GROUP BY run_id
    )
    SELECT run_id, distinct_lists, listed_products, {round_half_even_sql("personal", 3)} AS list_uniqueness,
        {round_half_even_sql("covered")} AS coverage
    FROM counted"""


NEW_PURCHASES = f"""
SELECT customer_id, product_id, min(delivered_at) AS first_at, count(DISTINCT invoice_id) AS n_invoices,
    min(first_at) OVER (PARTITION BY customer_id) < {CUTOFF} AS known_customer
FROM invoice_lines WHERE {IS_COMPLETE} AND {HAS_UNITS} GROUP BY customer_id, product_id QUALIFY first_at >= {CUTOFF}"""

CUSTOMER_REPORT = f"WITH {_REPORT} SELECT * FROM report"

_ARRAY_COLUMNS = (
    "recommended",
    "prior",
    "will_buy",
    "hits",
    "prior_recommended",
    "new_products",
)

NAMED_CUSTOMER_REPORT = f"""
WITH {_REPORT}
SELECT * EXCLUDE (names) REPLACE ({", ".join(f"[names[id] FOR id IN {column}] AS {column}" for column in _ARRAY_COLUMNS)})
FROM (SELECT *, (SELECT map(list(product_id), list(product_name)) FROM product_names) AS names FROM report)"""

HIT_RATES = f"""
WITH {_REPORT}
SELECT run_id, threshold, count(*) AS n_customers, count(*) FILTER (n_hits >= threshold) AS hit_customers,
    count(*) FILTER (n_new > 0) AS eligible_customers,
    {round_half_even_sql("hit_customers / nullif(eligible_customers, 0)")} AS hit_rate
FROM (SELECT *, unnest([1, 2]) AS threshold FROM report) GROUP BY run_id, threshold"""

PRECISION_RECALL_ON_NEW = f"""
WITH {_REPORT}
SELECT run_id, customer_id, n_new, len(list_intersect(recommended, new_products)) AS n_matches,
    n_matches / 5 AS precision_at_n, n_matches / n_new AS recall_at_n
FROM report WHERE n_new > 0"""

LIST_SIZE_SWEEP = f"""
WITH {_BASKETS},
cut AS (
    SELECT run_id, n, customer_id, any_value(len(tried)) AS n_new,
        count(DISTINCT product_id) FILTER (list_rank <= n AND list_contains(tried, product_id)) AS matches
    FROM (SELECT *, unnest([3, 5, 10]) AS n FROM offer_lists WHERE NOT leave_one_out)
    LEFT JOIN baskets USING (customer_id) GROUP BY run_id, n, customer_id
)
SELECT run_id, n, count(n_new) AS eligible_customers, sum(matches)::BIGINT AS n_matches,
    {round_half_even_sql("n_matches / nullif(n * eligible_customers, 0)")} AS precision_at_n,
    {round_half_even_sql("round(avg(matches / n_new), 9)")} AS recall_at_n
FROM cut GROUP BY run_id, n"""

HOLDOUT_HIT_RATES = f"""
WITH {_HOLDOUT_OUTCOMES}
SELECT run_id, count(*) AS n_customers, count(*) FILTER (found) AS n_found,
    {round_half_even_sql("n_found / n_customers")} AS loo_rate
FROM finds GROUP BY run_id"""

HOLDOUT_HITS = (
    f"WITH {_HOLDOUT_OUTCOMES} SELECT run_id, customer_id FROM finds WHERE found"
)

HIT_POPULARITY = f"""
WITH {train_test_ctes()}, {NAME_LOOKUPS}, {_list_ctes("NOT leave_one_out")}
{_popularity_query("entries JOIN test USING (customer_id, product_id)", "n_hits")}"""

RECOMMENDED_POPULARITY = (
    f"WITH {NAME_LOOKUPS}, {_list_ctes()} {_popularity_query('entries', 'n_lists')}"
)

NAMED_LISTS = f"""
WITH {NAME_LOOKUPS}, {_list_ctes()}
SELECT run_id, customer_id, customer_name, list(product_id ORDER BY list_rank) AS product_ids,
    list(product_name ORDER BY list_rank) AS product_names
FROM entries LEFT JOIN product_names USING (product_id) LEFT JOIN customer_names USING (customer_id) GROUP BY ALL"""

LIST_FREQUENCY = f"""
WITH {_list_ctes()}
SELECT run_id, array_to_string(product_ids, ',') AS list_key, product_ids[1] AS top1, product_ids[2] AS top2,
    product_ids[3] AS top3, product_ids[4] AS top4, product_ids[5] AS top5, count(*) AS n_customers
FROM lists GROUP BY run_id, product_ids"""

LIST_DIVERSITY = diversity_query("true")

LISTS_WITH_PRODUCT = f"""
WITH {NAME_LOOKUPS}, {_list_ctes()}
SELECT run_id, count(DISTINCT customer_id) FILTER (contains(product_name, 'ICED BREW')) AS lists_with,
    count(DISTINCT customer_id) - lists_with AS lists_without
FROM entries LEFT JOIN product_names USING (product_id) GROUP BY run_id"""
