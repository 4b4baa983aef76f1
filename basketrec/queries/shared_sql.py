"""SQL fragments shared by the DuckDB reference queries."""

CUTOFF = "TIMESTAMP '2020-06-01 00:00:00'"
SPLIT = f"CASE WHEN delivered_at < {CUTOFF} THEN 'train' WHEN delivered_at >= {CUTOFF} THEN 'test' END"
HAS_UNITS = "isfinite(quantity) AND quantity > 0"
IS_POSITIVE = f"""{HAS_UNITS} AND isfinite(product_amount) AND product_amount > 0
    AND isfinite(total_amount) AND total_amount > 0"""
IS_COMPLETE = (
    "customer_id IS NOT NULL AND product_id IS NOT NULL AND delivered_at IS NOT NULL"
)
IS_NON_PRODUCT = """regexp_matches(
    coalesce(product_name, ''), 'ΠΡΟΣΘΕΤΑ|ΛΑΘΟΣ|ΠΡΟΣΦΟΡΑ|ΤΕΛΟΣ|ΔΩΡΕΑΝ|FREE ΚΑΦΕΣ|FREE ΧΥΜΟΣ')"""

NAME_LOOKUPS = """
product_names AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY ALL),
customer_names AS (SELECT customer_id, min(customer_name) AS customer_name FROM customers GROUP BY ALL)"""

TOP_RATED_PRODUCTS = """
favourites AS (
    SELECT * FROM train QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rating DESC, product_id) = 1
)"""


def round_half_even_sql(expr: str, decimals: int = 2) -> str:
    scaled = f"(({expr}) * {10**decimals})"
    rounded = f"CASE WHEN {scaled} - floor({scaled}) = 0.5 THEN 2 * round({scaled} / 2) ELSE round({scaled}) END"
    return f"({rounded} / {10**decimals})"


def nan_to_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def parse_metric_sql(column: str) -> str:
    """Build an expression that parses a logged metric string as a double, or NULL if it is not numeric."""
    return rf"CASE WHEN regexp_full_match({column}, '-?[0-9]+(\.[0-9]+)?') THEN {column}::DOUBLE END"


def fold(n_folds: int) -> str:
    return f"('0x' || md5(customer_id || ':' || product_id)[1:8])::BIGINT % {n_folds}"


def train_test_ctes(rating_kind: str = "quantity", source: str = "ratings") -> str:
    """Build the ``train`` and ``test`` CTEs for one rating kind."""
    return ",".join(f"""
{split} AS MATERIALIZED (
    SELECT customer_id, product_id, rating FROM {source} WHERE rating_kind = '{rating_kind}' AND split = '{split}'
)""" for split in ("train", "test"))


def baseline(
    train_query: str = "SELECT 0 AS fit, 15 AS reg_u, 10 AS reg_i, * FROM train",
) -> str:
    """Build CTEs keyed by ``fit``: ``fitted``, ``scale``, and biases ``bi<n>`` and ``bu<n>`` for ten ALS epochs."""
    bias_ctes = ",".join(f"""
bi{n} AS MATERIALIZED (
    SELECT fit, product_id, count(*) AS n_ratings, sum(rating - mu - bias) / (any_value(reg_i) + count(*)) AS bias
    FROM fitted JOIN scale USING (fit) JOIN bu{n - 1} USING (fit, customer_id) GROUP BY fit, product_id
),
bu{n} AS MATERIALIZED (
    SELECT fit, customer_id, count(*) AS n_ratings, sum(rating - mu - bias) / (any_value(reg_u) + count(*)) AS bias
    FROM fitted JOIN scale USING (fit) JOIN bi{n} USING (fit, product_id) GROUP BY fit, customer_id
)""" for n in range(1, 11))
    return f"""
fitted AS MATERIALIZED ({train_query}),
scale AS MATERIALIZED (SELECT fit, avg(rating) AS mu, min(rating) AS lo, max(rating) AS hi FROM fitted GROUP BY fit),
bu0 AS (SELECT DISTINCT fit, customer_id, 0.0 AS bias FROM fitted),{bias_ctes}"""


def baseline_estimates(pairs_query: str, n_epochs: int = 10) -> str:
    """Build a query that adds the baseline ``score`` and ``estimate`` to ``pairs_query``, which must select ``fit``."""
    return f"""
    SELECT pairs.*, mu, mu + coalesce(u.bias, 0) + coalesce(i.bias, 0) AS score,
        least(greatest(score, lo), hi) AS estimate, u.bias IS NOT NULL AND i.bias IS NOT NULL AS is_known
    FROM ({pairs_query}) pairs JOIN scale USING (fit)
    LEFT JOIN bu{n_epochs} u USING (fit, customer_id) LEFT JOIN bi{n_epochs} i USING (fit, product_id)"""


UNSEEN_CANDIDATES = """
    SELECT * FROM (SELECT DISTINCT fit, customer_id FROM fitted)
    JOIN (SELECT DISTINCT fit, product_id FROM fitted) USING (fit)
    ANTI JOIN fitted USING (fit, customer_id, product_id)"""


def top_five_query(scores_query: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id)::INT AS rank
    FROM ({scores_query}) QUALIFY rank <= 5"""
