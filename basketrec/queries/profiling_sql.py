"""DuckDB reference SQL for the queries in ``profiling``."""

from basketrec.queries.shared_sql import HAS_UNITS, IS_POSITIVE, SPLIT, nan_to_null

_MEASURE_COLUMNS = ("quantity", "product_amount", "total_amount")
_NON_MEASURE_COLUMNS = (
    "invoice_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "delivered_at",
)
_COLUMN_EXPRESSIONS = {
    **{name: name for name in _NON_MEASURE_COLUMNS},
    **{name: nan_to_null(name) for name in _MEASURE_COLUMNS},
}
_DATED = f"dated AS (SELECT *, {SPLIT} AS split FROM invoice_lines WHERE delivered_at IS NOT NULL)"
_ACTIVITY = f"""{_DATED},
activity AS (
    SELECT split, customer_id, min(customer_name) AS customer_name, count(DISTINCT product_id) AS n_products,
        count(DISTINCT invoice_id) AS n_invoices
    FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL
)"""

NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n, avg({name}) AS mean, stddev_samp({name}) AS stddev,
        min({name}) AS min_value, quantile_cont({name}, 0.25) AS p25, quantile_cont({name}, 0.5) AS p50,
        quantile_cont({name}, 0.75) AS p75, max({name}) AS max_value
    FROM invoice_lines WHERE {IS_POSITIVE}""" for name in _MEASURE_COLUMNS)

COLUMN_QUALITY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({expr}) AS n_missing,
        count(DISTINCT {expr}) AS n_distinct
    FROM invoice_lines"""
    for name, expr in {"line_id": "line_id", **_COLUMN_EXPRESSIONS}.items()
)

DUPLICATE_ROWS = f"""
SELECT count(*) AS n_rows, count(*) - count(DISTINCT ({", ".join(_COLUMN_EXPRESSIONS.values())})) AS n_duplicates,
    count(*) - count(DISTINCT line_id) AS n_resent
FROM invoice_lines"""

DATASET_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS scope, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
        count(DISTINCT product_id) AS n_products, count(DISTINCT invoice_id) AS n_invoices
    FROM invoice_lines WHERE '{scope}' IN ('all', {SPLIT})"""
    for scope in ("all", "train", "test")
)

TIME_SUMMARY = f"""
WITH {_DATED}
SELECT split, sum(n)::BIGINT AS n_rows, count(*) AS n_times,
    first(delivered_at ORDER BY n DESC, delivered_at) AS top_time,
    max(n) AS top_rows, min(delivered_at) AS first_at, max(delivered_at) AS last_at
FROM (SELECT split, delivered_at, count(*) AS n FROM dated GROUP BY ALL) GROUP BY split"""

AMBIGUOUS_NAMES = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {entity}_name AS name, count(DISTINCT {entity}_id) AS n_ids,
        first({entity}_id ORDER BY delivered_at DESC NULLS LAST, {entity}_id DESC) AS latest_id
    FROM invoice_lines WHERE {entity}_name IS NOT NULL AND {entity}_id IS NOT NULL GROUP BY name HAVING n_ids > 1"""
    for entity in ("product", "customer")
)

RESOLVED_NAMES = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {entity}_name AS name, min({entity}_id) AS id, count(DISTINCT {entity}_id) AS n_ids
    FROM (SELECT DISTINCT {entity}_name FROM invoice_lines WHERE {entity}_name IS NOT NULL)
    LEFT JOIN {entity}s USING ({entity}_name) GROUP BY name"""
    for entity in ("product", "customer")
)

MOST_COMMON_QUANTITIES = f"""
WITH sold AS (SELECT * FROM invoice_lines WHERE {HAS_UNITS}),
scoped AS (
    SELECT 'raw' AS scope, quantity AS units FROM sold
    UNION ALL SELECT {SPLIT}, quantity FROM sold WHERE delivered_at IS NOT NULL
    UNION ALL SELECT 'per_invoice', sum(quantity) FROM sold WHERE product_name IS NOT NULL
    GROUP BY invoice_id, product_name
)
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY n_lines DESC, quantity)::INT AS rank, quantity, n_lines
FROM (SELECT scope, round(units, 6) AS quantity, count(*) AS n_lines FROM scoped GROUP BY ALL) QUALIFY rank <= 10"""

LONG_TAIL = f"""
WITH {_DATED}
SELECT split, product_name, count(*) AS n_sales, count(DISTINCT customer_id) AS n_customers,
    row_number() OVER (PARTITION BY split ORDER BY n_sales DESC, product_name)::INT AS rank
FROM dated WHERE product_name IS NOT NULL AND customer_id IS NOT NULL GROUP BY split, product_name"""

CUSTOMER_ACTIVITY = f"""
WITH {_ACTIVITY}
SELECT *, CASE WHEN row_number() OVER broadest <= 5 THEN row_number() OVER broadest END::INT AS top_rank
FROM activity WINDOW broadest AS (PARTITION BY split ORDER BY n_products DESC, customer_id)"""

ACTIVITY_DISTRIBUTION = f"""
WITH {_ACTIVITY},
measured AS (
    SELECT split, unnest(['products', 'invoices']) AS measure, unnest([n_products, n_invoices]) AS own FROM activity
),
curves AS (
    SELECT split, measure, min(own) AS lo, max(own) AS hi, stddev_samp(own) * pow(count(*), -0.2) AS h
    FROM measured GROUP BY split, measure
)
SELECT split, measure, value, count(*) FILTER (own = value) AS n_customers,
    CASE WHEN lo = hi THEN 5 ELSE least(10 * (value - lo) // (hi - lo), 9) END::INT AS bin,
    CASE WHEN lo < hi THEN avg(exp(-pow((value - own) / h, 2) / 2)) / h / sqrt(2 * pi()) END AS density
FROM (SELECT DISTINCT split, measure, own AS value FROM measured)
JOIN measured USING (split, measure) JOIN curves USING (split, measure)
GROUP BY split, measure, value, lo, hi, h"""

RATING_HISTOGRAMS = """
WITH ranges AS (
    SELECT rating_kind, split, count(*) AS total, CASE WHEN min(rating) = max(rating) THEN 0.5 ELSE 0 END AS margin,
        min(rating) - margin AS lo, max(rating) + margin AS hi, (hi - lo) / 10 AS w
    FROM ratings GROUP BY rating_kind, split
)
SELECT rating_kind, split, bin::INT AS bin, lo + bin * w AS lower_edge, lo + (bin + 1) * w AS upper_edge,
    count(*) FILTER (least(floor(round(10 * (rating - lo) / (hi - lo), 9)), 9) = bin) AS n_ratings,
    n_ratings / w / total AS density
FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) JOIN ratings USING (rating_kind, split)
GROUP BY rating_kind, split, bin, lo, w, total"""

RATING_DENSITIES = """
WITH points AS (
    SELECT rating_kind, split, min(rating) AS lo, max(rating) AS hi,
        stddev_samp(rating) * pow(count(*), -0.2) AS bandwidth, unnest(range(1000)) AS point
    FROM ratings GROUP BY rating_kind, split HAVING lo < hi
),
curves AS (
    SELECT rating_kind, split, point::INT AS point, x, bandwidth,
        sum(n * exp(-pow((x - rating) / bandwidth, 2) / 2)) / sum(n) / bandwidth / sqrt(2 * pi()) AS density
    FROM (SELECT *, lo + (hi - lo) * (2 * point / 999 - 0.5) AS x FROM points)
    JOIN (SELECT rating_kind, split, rating, count(*) AS n FROM ratings GROUP BY ALL) USING (rating_kind, split)
    GROUP BY rating_kind, split, point, x, bandwidth
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curves"""
