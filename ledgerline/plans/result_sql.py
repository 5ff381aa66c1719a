"""DuckDB SQL that states what each job returns, over the stored tables
(registered as views under their own names). Tests run both and compare.

Money is summed as DECIMAL(28,6), as the jobs do, so totals are exact.
"""

# The normalized 'yyyy-MM-dd' day of a date text column named `date`.
_DAY_TIME = (
    r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?[ T]"
    r"([01]?\d|2[0-3]):([0-5]?\d)(?::([0-5]?\d)(?:\.\d{1,9})?)?"
    r"\s*(?:Z|([+-])(0?\d|1[0-8])(?::?([0-5]\d))?)?\s*$"
)
_DAY_ONLY = r"^\s*(\d{4})(?:-(\d{1,2}))?(?:-(\d{1,2}))?\s*$"


def _g(pattern: str, i: int, col: str = "date") -> str:
    return f"nullif(regexp_extract({col}, '{pattern}', {i}), '')"


def _offset_minutes(col: str) -> str:
    sign = f"(CASE WHEN {_g(_DAY_TIME, 7, col)} = '-' THEN -1 ELSE 1 END)"
    return (
        f"({sign} * (coalesce(CAST({_g(_DAY_TIME, 8, col)} AS INTEGER), 0) * 60 "
        f"+ coalesce(CAST({_g(_DAY_TIME, 9, col)} AS INTEGER), 0)))"
    )


def normalized_day_sql(col: str = "date") -> str:
    """DuckDB expression for the normalized day of a text column."""
    plain = (
        f"strftime(try_strptime({_g(_DAY_ONLY, 1, col)} || '-' || lpad(coalesce({_g(_DAY_ONLY, 2, col)}, '1'), 2, '0')"
        f" || '-' || lpad(coalesce({_g(_DAY_ONLY, 3, col)}, '1'), 2, '0'), '%Y-%m-%d'), '%Y-%m-%d')"
    )
    local = (
        f"try_strptime({_g(_DAY_TIME, 1, col)} || '-' || lpad(coalesce({_g(_DAY_TIME, 2, col)}, '1'), 2, '0')"
        f" || '-' || lpad(coalesce({_g(_DAY_TIME, 3, col)}, '1'), 2, '0') || ' ' || lpad({_g(_DAY_TIME, 4, col)}, 2, '0')"
        f" || ':' || lpad({_g(_DAY_TIME, 5, col)}, 2, '0') || ':' || lpad(coalesce({_g(_DAY_TIME, 6, col)}, '0'), 2, '0'),"
        f" '%Y-%m-%d %H:%M:%S')"
    )
    timed = f"strftime({local} - to_minutes({_offset_minutes(col)}), '%Y-%m-%d')"
    return (
        f"(CASE WHEN regexp_matches({col}, '{_DAY_ONLY}') THEN {plain} "
        f"WHEN regexp_matches({col}, '{_DAY_TIME}') THEN {timed} END)"
    )


NORMALIZED_DAY = normalized_day_sql("date")
EXACT = "CAST(CASE WHEN isfinite(sales_amount) THEN sales_amount END AS DECIMAL(28,6))"
MONEY_SUM = f"CAST(sum({EXACT}) AS DOUBLE)"
MONEY_MEAN = f"CAST(sum({EXACT}) AS DOUBLE) / count({EXACT})"
DAYS = (
    "days AS (SELECT product_id, category, sales_amount, quantity, "
    f"{NORMALIZED_DAY} AS date FROM sale_records)"
)

# ---- the recorded transactions ---------------------------------------------------

CATEGORY_SUMMARY_SQL = f"""
SELECT category, count(*) AS total_transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {MONEY_SUM} AS total_sales, {MONEY_MEAN} AS avg_sales_amount
FROM sale_records GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST
"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT category, count(*) AS total_transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {MONEY_SUM} AS total_sales, {MONEY_MEAN} AS avg_sales_amount,
       CAST(sum(quantity) AS DOUBLE) / count(quantity) AS avg_quantity_per_transaction
FROM sale_records GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST
"""

DAILY_TRENDS_SQL = f"""
WITH {DAYS}
SELECT date, count(*) AS daily_transactions, CAST(sum(quantity) AS BIGINT) AS daily_quantity,
       {MONEY_SUM} AS daily_sales
FROM days GROUP BY date ORDER BY date ASC NULLS FIRST
"""

TYPED_DATES_SQL = f"""
WITH {DAYS}
SELECT CAST(date AS DATE) AS date, count(*) AS daily_transactions,
       CAST(sum(quantity) AS BIGINT) AS daily_quantity, {MONEY_SUM} AS daily_sales
FROM days GROUP BY date ORDER BY 1 ASC NULLS FIRST
"""

CATEGORY_TRENDS_SQL = f"""
WITH {DAYS}
SELECT date, category, count(*) AS transactions, {MONEY_SUM} AS sales
FROM days GROUP BY date, category ORDER BY date ASC NULLS FIRST, category ASC NULLS FIRST
"""

CATEGORY_SERIES_SQL = f"""
WITH {DAYS}
SELECT date, category, count(*) AS transactions, {MONEY_SUM} AS sales
FROM days WHERE category = 'Audio & Video' GROUP BY date, category ORDER BY date ASC NULLS FIRST
"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT product_id, category, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {MONEY_SUM} AS total_sales, {MONEY_MEAN} AS avg_sales
FROM sale_records GROUP BY product_id, category
"""

PRODUCT_DAILY_TRENDS_SQL = f"""
WITH {DAYS}
SELECT product_id, date, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {MONEY_SUM} AS total_sales
FROM days GROUP BY product_id, date
"""

MONTHLY_CATEGORY_SALES_SQL = f"""
WITH {DAYS}
SELECT substr(date, 1, 7) AS month, category, count(*) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, {MONEY_SUM} AS total_sales
FROM days GROUP BY 1, 2
"""

RECORD_COUNT_SQL = "SELECT count(*) AS total_transactions FROM sale_records"

SALES_TOTALS_SQL = f"""
SELECT count(*) AS total_transactions, coalesce({MONEY_SUM}, 0.0) AS total_sales,
       coalesce(CAST(sum(quantity) AS BIGINT), 0) AS total_quantity,
       CASE WHEN count(*) > 0 THEN coalesce({MONEY_SUM}, 0.0) / count(*) ELSE 0.0 END AS avg_sales_per_transaction
FROM sale_records
"""

DATE_RANGE_SQL = f"""
WITH {DAYS}
SELECT coalesce(min(date), 'N/A') AS date_start, coalesce(max(date), 'N/A') AS date_end FROM days
"""

DISTINCT_CATEGORIES_SQL = f"""
WITH {DAYS}
SELECT category, min(date) AS first_sale_date FROM days GROUP BY category
ORDER BY first_sale_date ASC NULLS LAST, category ASC NULLS LAST
"""

CATEGORY_SHARE_SQL = f"""
WITH per AS (
  SELECT category, coalesce(sum({EXACT}), 0) AS s FROM sale_records
  WHERE category IS NOT NULL GROUP BY category)
SELECT category, CAST(s AS DOUBLE) AS total_sales,
       CASE WHEN (SELECT sum(s) FROM per) = 0 THEN 0.0
            ELSE CAST(s AS DOUBLE) * 100.0 / CAST((SELECT sum(s) FROM per) AS DOUBLE) END AS share_pct
FROM per ORDER BY total_sales DESC, category
"""

NORMALIZE_DATES_SQL = f"""
SELECT product_id, category, sales_amount, quantity, {NORMALIZED_DAY} AS date FROM sale_records
"""

HIGH_VALUE_FILTER_SQL = f"""
WITH {DAYS}
SELECT * FROM days WHERE sales_amount >= 1000.0
"""

HIGH_VALUE_SALES_SQL = """
SELECT product_id, category, sales_amount, quantity, date FROM sale_records WHERE sales_amount >= 1000.0
ORDER BY sales_amount DESC, product_id ASC NULLS LAST, category ASC NULLS LAST,
         quantity ASC NULLS LAST, date ASC NULLS LAST
"""

_PRODUCTS = f"""products AS (
  SELECT product_id, category, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         {MONEY_SUM} AS total_sales, {MONEY_MEAN} AS avg_sales
  FROM sale_records GROUP BY product_id, category)"""

TOP_PRODUCTS_SQL = f"""
WITH {_PRODUCTS}
SELECT * FROM products
ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {_PRODUCTS}
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, transactions, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY category
         ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS LAST) AS rank FROM products)
WHERE rank <= 5
"""

TOP_CATEGORY_SQL = f"""
WITH per AS (SELECT category, {MONEY_SUM} AS total_sales FROM sale_records GROUP BY category),
best AS (SELECT * FROM per ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST LIMIT 1)
SELECT CASE WHEN (SELECT count(*) FROM per) = 0 THEN 'N/A' ELSE (SELECT category FROM best) END AS top_category,
       CASE WHEN (SELECT count(*) FROM per) = 0 THEN 0.0 ELSE (SELECT total_sales FROM best) END AS top_category_sales
"""

TOP_PRODUCT_SQL = f"""
WITH {_PRODUCTS},
best AS (SELECT * FROM products ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS LAST,
         category ASC NULLS LAST LIMIT 1)
SELECT CASE WHEN (SELECT count(*) FROM products) = 0 THEN 'N/A' ELSE (SELECT product_id FROM best) END AS top_product,
       CASE WHEN (SELECT count(*) FROM products) = 0 THEN 0.0 ELSE (SELECT total_sales FROM best) END AS top_product_sales
"""

PEAK_SALES_DAY_SQL = f"""
WITH {DAYS},
per AS (SELECT date, {MONEY_SUM} AS s FROM days WHERE date IS NOT NULL GROUP BY date),
ok AS (SELECT * FROM per WHERE s IS NOT NULL),
best AS (SELECT * FROM ok ORDER BY s DESC, date ASC LIMIT 1)
SELECT coalesce((SELECT date FROM best), 'N/A') AS peak_sales_day,
       coalesce((SELECT s FROM best), 0.0) AS peak_sales_amount
"""

INSIGHTS_REPORT_SQL = f"""
WITH t AS ({SALES_TOTALS_SQL}), c AS ({TOP_CATEGORY_SQL}), p AS ({TOP_PRODUCT_SQL}),
d AS ({DATE_RANGE_SQL}), k AS ({PEAK_SALES_DAY_SQL})
SELECT t.total_transactions, t.total_sales, t.total_quantity, t.avg_sales_per_transaction,
       c.top_category, c.top_category_sales, p.top_product, p.top_product_sales,
       d.date_start, d.date_end, k.peak_sales_day, k.peak_sales_amount
FROM t, c, p, d, k
"""

FORMATTED_SUMMARY_SQL = f"""
WITH r AS ({INSIGHTS_REPORT_SQL})
SELECT format('{{:,}}', total_transactions) AS total_transactions,
       '$' || format('{{:,.2f}}', total_sales) AS total_sales,
       format('{{:,}}', total_quantity) AS total_quantity,
       '$' || format('{{:,.2f}}', avg_sales_per_transaction) AS avg_sales_per_transaction,
       top_category, '$' || format('{{:,.2f}}', top_category_sales) AS top_category_sales,
       top_product, '$' || format('{{:,.2f}}', top_product_sales) AS top_product_sales,
       date_start, date_end, peak_sales_day, '$' || format('{{:,.2f}}', peak_sales_amount) AS peak_sales_amount
FROM r
"""

FORMATTED_SHARES_SQL = f"""
WITH s AS ({CATEGORY_SHARE_SQL})
SELECT category, '$' || format('{{:,.2f}}', total_sales) AS total_sales,
       format('{{:.2f}}', share_pct) || '%' AS share_pct
FROM s ORDER BY s.total_sales DESC, category
"""

_BOX_VALUES = "category IS NOT NULL AND isfinite(sales_amount)"

AMOUNT_BOX_STATS_SQL = f"""
WITH q AS (
  SELECT category, count(*) AS n,
         quantile_cont(sales_amount, 0.25) AS q1, quantile_cont(sales_amount, 0.5) AS median,
         quantile_cont(sales_amount, 0.75) AS q3
  FROM sale_records WHERE {_BOX_VALUES} GROUP BY category),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.category, f.n, f.q1, f.median, f.q3,
       least(f.q1, min(s.sales_amount) FILTER (WHERE s.sales_amount >= f.lo)) AS whisker_low,
       greatest(f.q3, max(s.sales_amount) FILTER (WHERE s.sales_amount <= f.hi)) AS whisker_high,
       count(*) FILTER (WHERE s.sales_amount < f.lo OR s.sales_amount > f.hi) AS outliers
FROM f JOIN sale_records s ON s.category = f.category AND isfinite(s.sales_amount)
GROUP BY f.category, f.n, f.q1, f.median, f.q3
"""

SCATTER_POINTS_SQL = """
SELECT category, quantity, sales_amount FROM sale_records
WHERE category IS NOT NULL AND quantity IS NOT NULL AND isfinite(sales_amount)
"""

AMOUNT_OUTLIERS_SQL = f"""
WITH {DAYS},
q AS (SELECT category, quantile_cont(sales_amount, 0.25) AS q1, quantile_cont(sales_amount, 0.75) AS q3
      FROM sale_records WHERE {_BOX_VALUES} GROUP BY category)
SELECT d.product_id, d.category, d.sales_amount, d.quantity, d.date
FROM days d JOIN q ON d.category = q.category
WHERE isfinite(d.sales_amount)
  AND (d.sales_amount < q.q1 - 1.5 * (q.q3 - q.q1) OR d.sales_amount > q.q3 + 1.5 * (q.q3 - q.q1))
"""


def _histogram_sql(value: str, where: str) -> str:
    return f"""
WITH v AS (SELECT CAST({value} AS DOUBLE) AS x FROM sale_records WHERE {where}),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n FROM v),
c AS (SELECT least(CAST(floor(20 * (x - lo) / (hi - lo)) AS BIGINT) + 1, 20) AS bin, count(*) AS k
      FROM v, b GROUP BY 1),
axis AS (SELECT CAST(range AS BIGINT) AS bin FROM range(1, 21), b WHERE b.n > 0)
SELECT axis.bin, lo + (axis.bin - 1) * (hi - lo) / 20 AS bin_start, lo + axis.bin * (hi - lo) / 20 AS bin_end,
       coalesce(c.k, 0) AS transactions
FROM axis CROSS JOIN b LEFT JOIN c ON c.bin = axis.bin ORDER BY axis.bin
"""


QUANTITY_HISTOGRAM_SQL = _histogram_sql("quantity", "quantity IS NOT NULL")
AMOUNT_HISTOGRAM_SQL = _histogram_sql("sales_amount", "isfinite(sales_amount)")

QUANTITY_VS_AMOUNT_SQL = """
WITH v AS (SELECT category, CAST(quantity AS DOUBLE) AS q, sales_amount AS a FROM sale_records
           WHERE category IS NOT NULL AND quantity IS NOT NULL AND isfinite(sales_amount)),
b AS (SELECT CASE WHEN min(q) = max(q) THEN min(q) - 0.5 ELSE min(q) END AS qlo,
             CASE WHEN min(q) = max(q) THEN max(q) + 0.5 ELSE max(q) END AS qhi,
             CASE WHEN min(a) = max(a) THEN min(a) - 0.5 ELSE min(a) END AS alo,
             CASE WHEN min(a) = max(a) THEN max(a) + 0.5 ELSE max(a) END AS ahi FROM v)
SELECT category, least(CAST(floor(20 * (q - qlo) / (qhi - qlo)) AS BIGINT) + 1, 20) AS quantity_bin,
       least(CAST(floor(20 * (a - alo) / (ahi - alo)) AS BIGINT) + 1, 20) AS amount_bin, count(*) AS transactions
FROM v, b GROUP BY 1, 2, 3
"""

PERFORMANCE_DASHBOARD_SQL = f"""
WITH c AS (SELECT *, CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS r
           FROM ({CATEGORY_PERFORMANCE_SQL})),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS LAST,
                 category ASC NULLS LAST) AS INTEGER) AS r FROM ({TOP_PRODUCTS_SQL}) LIMIT 5)
SELECT 'Total Sales by Category' AS panel, r AS rank, category AS label, total_sales AS value FROM c
UNION ALL SELECT 'Average Sales Amount by Category', r, category, avg_sales_amount FROM c
UNION ALL SELECT 'Total Transactions by Category', r, category, CAST(total_transactions AS DOUBLE) FROM c
UNION ALL SELECT 'Average Quantity per Transaction', r, category, avg_quantity_per_transaction FROM c
UNION ALL SELECT 'Top 5 Products by Sales', r, product_id, total_sales FROM t
"""

DUPLICATE_RECORDS_SQL = """
SELECT product_id, category, sales_amount, quantity, date, count(*) AS copies
FROM sale_records GROUP BY ALL HAVING count(*) > 1
"""

COLUMN_NULL_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS rows FROM sale_records)
SELECT 'product_id' AS column_name, rows,
       (SELECT count(*) FROM sale_records WHERE product_id IS NULL) AS nulls,
       (SELECT count(*) FROM sale_records WHERE regexp_full_match(product_id, '\\s*')) AS blanks FROM n
UNION ALL SELECT 'category', rows, (SELECT count(*) FROM sale_records WHERE category IS NULL),
       (SELECT count(*) FROM sale_records WHERE regexp_full_match(category, '\\s*')) FROM n
UNION ALL SELECT 'sales_amount', rows, (SELECT count(*) FROM sale_records WHERE sales_amount IS NULL), NULL FROM n
UNION ALL SELECT 'quantity', rows, (SELECT count(*) FROM sale_records WHERE quantity IS NULL), NULL FROM n
UNION ALL SELECT 'date', rows, (SELECT count(*) FROM sale_records WHERE date IS NULL),
       (SELECT count(*) FROM sale_records WHERE regexp_full_match(date, '\\s*')) FROM n
"""

CATEGORY_VARIANTS_SQL = """
WITH t AS (SELECT category, lower(nfc_normalize(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))) AS folded,
                  count(*) AS transactions
           FROM sale_records WHERE category IS NOT NULL GROUP BY category)
SELECT * FROM t WHERE folded IN (SELECT folded FROM t GROUP BY folded HAVING count(*) > 1)
"""

DATE_SHAPE_AUDIT_SQL = f"""
SELECT regexp_replace(date, '[0-9]', '9', 'g') AS shape, count(*) AS rows,
       count(*) FILTER (WHERE {NORMALIZED_DAY} IS NOT NULL) AS readable
FROM sale_records GROUP BY 1
"""

PRODUCT_MULTI_CATEGORY_SQL = """
SELECT product_id, list_sort(list(DISTINCT category)) AS categories, count(*) AS transactions
FROM sale_records WHERE product_id IS NOT NULL AND category IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT category) >= 2
"""

HIGH_VALUE_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS transactions,
       count(*) FILTER (WHERE sales_amount >= 1000.0) AS high_value_transactions,
       coalesce(CAST(sum({EXACT}) FILTER (WHERE sales_amount >= 1000.0) AS DOUBLE), 0.0) AS high_value_sales,
       100.0 * count(*) FILTER (WHERE sales_amount >= 1000.0) / count(*) AS high_value_pct
FROM sale_records GROUP BY category
"""

CATEGORY_DAY_CUBE_SQL = f"""
WITH {DAYS}
SELECT CASE grouping(date, category) WHEN 0 THEN 'day_category' WHEN 1 THEN 'day'
            WHEN 2 THEN 'category' ELSE 'all' END AS level,
       date, category, count(*) AS transactions, {MONEY_SUM} AS sales
FROM days GROUP BY CUBE (date, category)
"""

_PER_DAY = f"""per AS (SELECT date, count(*) AS n, coalesce(sum({EXACT}), 0) AS s FROM days
                 WHERE date IS NOT NULL GROUP BY date)"""

CUMULATIVE_DAILY_SALES_SQL = f"""
WITH {DAYS}, {_PER_DAY}
SELECT date, n AS daily_transactions, CAST(s AS DOUBLE) AS daily_sales,
       CAST(sum(n) OVER (ORDER BY date) AS BIGINT) AS cumulative_transactions,
       CAST(sum(s) OVER (ORDER BY date) AS DOUBLE) AS cumulative_sales
FROM per ORDER BY date
"""

ROLLING_7DAY_SALES_SQL = f"""
WITH {DAYS}, {_PER_DAY}
SELECT date, CAST(s AS DOUBLE) AS daily_sales,
       CAST(sum(s) OVER w AS DOUBLE) AS sales_7d, CAST(sum(n) OVER w AS BIGINT) AS transactions_7d,
       CAST(sum(s) OVER w AS DOUBLE) / 7.0 AS avg_daily_sales_7d
FROM per WINDOW w AS (ORDER BY CAST(date AS DATE) RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
ORDER BY date
"""

DAILY_SALES_CHANGE_SQL = f"""
WITH {DAYS}, {_PER_DAY}
SELECT date, CAST(s AS DOUBLE) AS daily_sales, lag(date) OVER (ORDER BY date) AS previous_date,
       CAST(lag(s) OVER (ORDER BY date) AS DOUBLE) AS previous_sales,
       CAST(s - lag(s) OVER (ORDER BY date) AS DOUBLE) AS change,
       CASE WHEN lag(s) OVER (ORDER BY date) <> 0
            THEN CAST(s - lag(s) OVER (ORDER BY date) AS DOUBLE) * 100.0 / CAST(lag(s) OVER (ORDER BY date) AS DOUBLE)
       END AS change_pct
FROM per ORDER BY date
"""

CATEGORY_DAILY_RANK_SQL = f"""
WITH {DAYS}, ct AS (SELECT date, category, {MONEY_SUM} AS sales FROM days GROUP BY date, category)
SELECT date, category, sales,
       CAST(row_number() OVER (PARTITION BY date ORDER BY sales DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank
FROM ct
"""

WEEKDAY_PROFILE_SQL = f"""
WITH {DAYS}, {_PER_DAY}
SELECT CAST(isodow(CAST(date AS DATE)) AS INTEGER) AS weekday, count(*) AS days,
       CAST(sum(n) AS BIGINT) AS transactions, CAST(sum(s) AS DOUBLE) AS total_sales,
       CAST(sum(s) AS DOUBLE) / count(*) AS avg_daily_sales
FROM per GROUP BY 1 ORDER BY 1
"""

REFUND_SUMMARY_SQL = f"""
SELECT category, count(*) FILTER (WHERE sales_amount < 0 AND isfinite(sales_amount)) AS refunds,
       CAST(coalesce(sum({EXACT}) FILTER (WHERE sales_amount < 0), 0) AS DOUBLE) AS refund_amount,
       CAST(coalesce(sum({EXACT}) FILTER (WHERE sales_amount > 0), 0) AS DOUBLE) AS gross_sales,
       CAST(coalesce(sum({EXACT}) FILTER (WHERE sales_amount > 0), 0)
            + coalesce(sum({EXACT}) FILTER (WHERE sales_amount < 0), 0) AS DOUBLE) AS net_sales
FROM sale_records GROUP BY category
"""

REVENUE_PARETO_SQL = f"""
WITH p AS (SELECT product_id, category, sum({EXACT}) AS s FROM sale_records GROUP BY product_id, category
           HAVING sum({EXACT}) IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY s DESC, product_id ASC NULLS LAST, category ASC NULLS LAST) AS rank,
             sum(s) OVER (ORDER BY s DESC, product_id ASC NULLS LAST, category ASC NULLS LAST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
             (SELECT sum(s) FROM p) AS total FROM p)
SELECT CAST(rank AS BIGINT) AS rank, product_id, category, CAST(s AS DOUBLE) AS total_sales,
       CAST(upto AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) AS cumulative_pct
FROM r WHERE total > 0 AND CAST(upto - s AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) < 80 ORDER BY rank
"""

CATEGORY_AMOUNT_FIT_SQL = """
SELECT category, count(*) AS n,
       CASE WHEN var_pop(quantity) = 0 THEN NULL ELSE regr_slope(sales_amount, quantity) END AS slope,
       CASE WHEN var_pop(quantity) = 0 THEN avg(sales_amount) ELSE regr_intercept(sales_amount, quantity) END AS intercept,
       CASE WHEN var_pop(quantity) = 0 OR var_pop(sales_amount) = 0 THEN NULL
            ELSE regr_r2(sales_amount, quantity) END AS r2
FROM sale_records WHERE category IS NOT NULL AND quantity IS NOT NULL AND isfinite(sales_amount)
GROUP BY category
"""

CATEGORY_TREND_FIT_SQL = f"""
WITH {DAYS}, ct AS (SELECT date, category, {MONEY_SUM} AS sales FROM days WHERE date IS NOT NULL
                    GROUP BY date, category HAVING {MONEY_SUM} IS NOT NULL),
pts AS (SELECT category, CAST(CAST(date AS DATE) - DATE '2023-01-01' AS DOUBLE) AS t, sales AS y FROM ct)
SELECT category, count(*) AS days,
       CASE WHEN count(*) > 1 THEN regr_slope(y, t) END AS slope_per_day,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, t) ELSE any_value(y) END AS intercept
FROM pts GROUP BY category
"""

# ---- the dropped files -------------------------------------------------------------------

_FIELD = r',("[^"]*(?:""[^"]*)*"?|[^,]*)'


def _unquote(tok: str) -> str:
    return (
        f"nullif(CASE WHEN starts_with({tok}, '\"') "
        f"THEN replace(regexp_replace({tok}, '^\"(.*?)\"?$', '\\1'), '\"\"', '\"') ELSE {tok} END, '')"
    )


def _amount(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?') THEN CAST({text} AS DOUBLE) END"


def _quantity(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?\\d+') THEN TRY_CAST({text} AS INTEGER) END"


def _fields_of(lines: str) -> str:
    """Lines that meet a condition and aren't empty, with their raw field texts f1..f5 and field count nf."""
    return f"""
SELECT file_name, line_no, line, len(tok) AS nf,
       {_unquote('tok[1]')} AS f1, {_unquote('tok[2]')} AS f2, {_unquote('tok[3]')} AS f3,
       {_unquote('tok[4]')} AS f4, {_unquote('tok[5]')} AS f5
FROM (SELECT *, regexp_extract_all(',' || t, '{_FIELD}', 1) AS tok
      FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM feed_lines)
      WHERE {lines} AND t <> '')
"""


FEED_FIELDS = _fields_of("line_no > 1")

CSV_SCAN_SQL = f"""
SELECT file_name, line_no, f1 AS product_id, f2 AS category, {_amount('f3')} AS sales_amount,
       {_quantity('f4')} AS quantity, f5 AS date
FROM ({FEED_FIELDS})
"""

LOADED_SQL = f"""
SELECT product_id, category, sales_amount, quantity, {NORMALIZED_DAY} AS date FROM ({CSV_SCAN_SQL})
"""

EXPORT_ROWS_SQL = LOADED_SQL

LOAD_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, problems FROM (
  SELECT file_name, line_no, line, concat_ws(',',
     CASE WHEN nf <> 5 THEN 'field_count' END,
     CASE WHEN f1 IS NULL OR f2 IS NULL OR f3 IS NULL OR f4 IS NULL OR f5 IS NULL THEN 'missing' END,
     CASE WHEN f3 IS NOT NULL AND {_amount('f3')} IS NULL THEN 'amount' END,
     CASE WHEN f4 IS NOT NULL AND {_quantity('f4')} IS NULL THEN 'quantity' END,
     CASE WHEN f5 IS NOT NULL AND {normalized_day_sql('f5')} IS NULL THEN 'date' END) AS problems
  FROM ({FEED_FIELDS}))
WHERE problems <> ''
"""

UNREADABLE_VALUES_SQL = f"""
WITH f AS ({FEED_FIELDS})
SELECT field, value, count(*) AS occurrences FROM (
  SELECT 'sales_amount' AS field, f3 AS value FROM f WHERE f3 IS NOT NULL AND {_amount('f3')} IS NULL
  UNION ALL SELECT 'quantity', f4 FROM f WHERE f4 IS NOT NULL AND {_quantity('f4')} IS NULL
  UNION ALL SELECT 'date', f5 FROM f WHERE f5 IS NOT NULL AND {normalized_day_sql('f5')} IS NULL)
GROUP BY field, value
"""

LISTED_ROWS_SQL = f"""
SELECT s.file_name, s.line_no, s.product_id, s.category, s.sales_amount, s.quantity,
       {normalized_day_sql('s.date')} AS date, f.arrived_at, f.source
FROM ({CSV_SCAN_SQL}) s JOIN feed_files f ON f.file_name = s.file_name
"""

FEED_FILE_SUMMARY_SQL = f"""
WITH l AS (SELECT file_name, count(*) AS lines FROM feed_lines GROUP BY file_name),
r AS (SELECT file_name, count(*) AS data_rows, min({normalized_day_sql('date')}) AS first_date,
             max({normalized_day_sql('date')}) AS last_date FROM ({CSV_SCAN_SQL}) GROUP BY file_name),
q AS (SELECT file_name, count(*) AS problem_rows FROM ({LOAD_QUARANTINE_SQL}) GROUP BY file_name)
SELECT f.file_name, f.source, f.arrived_at, coalesce(l.lines, 0) AS lines, coalesce(r.data_rows, 0) AS data_rows,
       coalesce(q.problem_rows, 0) AS problem_rows, r.first_date, r.last_date
FROM feed_files f LEFT JOIN l USING (file_name) LEFT JOIN r USING (file_name) LEFT JOIN q USING (file_name)
"""

LATE_FEED_ROWS_SQL = f"""
SELECT file_name, line_no, date, arrived_at, lag_days FROM (
  SELECT file_name, line_no, date, arrived_at,
         CAST(CAST(timezone('UTC', arrived_at) AS DATE) - CAST(date AS DATE) AS INTEGER) AS lag_days
  FROM ({LISTED_ROWS_SQL}) WHERE date IS NOT NULL)
WHERE lag_days > 3
"""

SOURCE_DAILY_SALES_SQL = f"""
SELECT source, date, count(*) AS transactions, {MONEY_SUM} AS sales FROM ({LISTED_ROWS_SQL}) GROUP BY source, date
"""

REDELIVERED_FILES_SQL = """
WITH c AS (SELECT f.file_name, f.arrived_at,
                  coalesce((SELECT string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no)
                            FROM feed_lines l WHERE l.file_name = f.file_name), '') AS content
           FROM feed_files f),
m AS (SELECT a.file_name, a.arrived_at, b.file_name AS original_file,
             row_number() OVER (PARTITION BY a.file_name ORDER BY b.arrived_at, b.file_name) AS k
      FROM c a JOIN c b ON a.content = b.content AND b.arrived_at < a.arrived_at)
SELECT file_name, arrived_at, original_file FROM m WHERE k = 1
"""


SKIPPED_DATA_LINES_SQL = f"""
SELECT * FROM (SELECT file_name, f1 AS product_id, f2 AS category, {_amount('f3')} AS sales_amount,
                      {_quantity('f4')} AS quantity, f5 AS date FROM ({_fields_of("line_no = 1")}))
WHERE sales_amount IS NOT NULL OR quantity IS NOT NULL OR {NORMALIZED_DAY} IS NOT NULL
"""

CLEAN_SALES_LOAD_SQL = f"""
SELECT s.file_name, s.line_no, s.product_id, s.category, s.sales_amount, s.quantity, {normalized_day_sql('s.date')} AS date
FROM ({CSV_SCAN_SQL}) s
WHERE s.file_name NOT IN (SELECT file_name FROM ({REDELIVERED_FILES_SQL}))
  AND (s.file_name, s.line_no) NOT IN (SELECT (file_name, line_no) FROM ({LOAD_QUARANTINE_SQL}))
"""

DAILY_REFRESH_SQL = f"""
WITH r AS (SELECT *, arrived_at <= (SELECT max(arrived_at) - INTERVAL 720 HOURS FROM feed_files) AS old FROM ({LISTED_ROWS_SQL}))
SELECT date, count(*) FILTER (old) AS previous_transactions, count(*) AS transactions,
       CAST(sum({EXACT}) FILTER (old) AS DOUBLE) AS previous_sales, {MONEY_SUM} AS sales
FROM r GROUP BY date HAVING bool_or(NOT old)
"""


def over_loaded(sql: str) -> str:
    """A sales-table query run over the rows loaded from the dropped files."""
    return f"WITH sale_records AS ({LOADED_SQL}) SELECT * FROM ({sql})"


def over_raw_scan(sql: str) -> str:
    """A sales-table query run over the scanned rows with raw date text."""
    return (
        "WITH sale_records AS (SELECT product_id, category, sales_amount, quantity, date "
        f"FROM ({CSV_SCAN_SQL})) SELECT * FROM ({sql})"
    )


def over_listed(sql: str) -> str:
    """A sales-table query run over the loaded rows of files listed in feed_files."""
    return (
        "WITH sale_records AS (SELECT product_id, category, sales_amount, quantity, date "
        f"FROM ({LISTED_ROWS_SQL})) SELECT * FROM ({sql})"
    )


ANALYZE_JOB_SQL = over_loaded(INSIGHTS_REPORT_SQL)
SCRIPT_SUMMARY_JOB_SQL = over_raw_scan(CATEGORY_SUMMARY_SQL)
DASHBOARD_JOB_SQL = over_loaded(PERFORMANCE_DASHBOARD_SQL)
TREND_JOB_SQL = over_loaded(
    f"""
SELECT 'all' AS level, CAST(date AS DATE) AS date, CAST(NULL AS VARCHAR) AS category, count(*) AS transactions,
       {MONEY_SUM} AS sales FROM sale_records GROUP BY date
UNION ALL
SELECT 'category', CAST(date AS DATE), category, count(*), {MONEY_SUM} FROM sale_records GROUP BY date, category
"""
)
INCREMENTAL_INGEST_SQL = f"""
SELECT file_name, line_no, product_id, category, sales_amount, quantity, date, arrived_at FROM ({LISTED_ROWS_SQL})
"""
STREAM_HIGH_VALUE_ALERTS_SQL = f"""
SELECT file_name, line_no, product_id, category, sales_amount, quantity, date, arrived_at FROM ({LISTED_ROWS_SQL})
WHERE sales_amount >= 1000.0
"""
STREAM_DAILY_TRENDS_SQL = over_listed(
    f"""SELECT date, count(*) AS daily_transactions, CAST(sum(quantity) AS BIGINT) AS daily_quantity,
       {MONEY_SUM} AS daily_sales FROM sale_records GROUP BY date ORDER BY date ASC NULLS FIRST"""
)
STREAM_CATEGORY_PERFORMANCE_SQL = over_listed(CATEGORY_PERFORMANCE_SQL)
STREAM_INSIGHTS_REPORT_SQL = over_listed(INSIGHTS_REPORT_SQL)
STREAM_CLEAN_SALES_SQL = f"SELECT s.*, f.arrived_at FROM ({CLEAN_SALES_LOAD_SQL}) s JOIN feed_files f ON f.file_name = s.file_name"

FOLDED_CATEGORY_PERFORMANCE_SQL = f"""
SELECT lower(nfc_normalize(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))) AS folded_category,
       count(*) AS total_transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {MONEY_SUM} AS total_sales, {MONEY_MEAN} AS avg_sales_amount,
       CAST(sum(quantity) AS DOUBLE) / count(quantity) AS avg_quantity_per_transaction,
       count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS variants
FROM sale_records GROUP BY 1
ORDER BY total_sales DESC NULLS LAST, folded_category ASC NULLS LAST
"""

MISTYPED_PRODUCT_IDS_SQL = """
WITH c AS (SELECT product_id, count(*) AS n, regexp_full_match(product_id, 'P[0-9]{6}') AS ok
           FROM sale_records WHERE product_id IS NOT NULL GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS likely, row_number() OVER (PARTITION BY a.product_id ORDER BY b.n DESC, b.product_id) AS k,
             count(*) OVER (PARTITION BY a.product_id) AS candidates
      FROM c a JOIN c b ON NOT a.ok AND b.ok AND length(a.product_id) BETWEEN 6 AND 8 AND levenshtein(a.product_id, b.product_id) = 1)
SELECT c.product_id, c.n AS transactions, coalesce(candidates, 0) AS candidates, likely AS likely_product_id
FROM c LEFT JOIN p ON p.product_id = c.product_id AND k = 1 WHERE NOT ok
"""

SALE_PRICE_CHANGES_SQL = f"""
WITH {DAYS}, s AS (SELECT *, sales_amount / quantity AS unit_price FROM days
                   WHERE date IS NOT NULL AND quantity > 0 AND sales_amount > 0 AND isfinite(sales_amount)),
d AS (SELECT product_id, category, date, sum(sales_amount) / sum(quantity) AS price FROM s GROUP BY ALL),
o AS (SELECT *, lag(date) OVER w AS previous_date, lag(price) OVER w AS previous_price
      FROM d WINDOW w AS (PARTITION BY product_id, category ORDER BY date))
SELECT s.product_id, s.category, s.date, quantity, unit_price, previous_date, previous_price, unit_price / previous_price AS price_ratio
FROM s JOIN o ON s.product_id IS NOT DISTINCT FROM o.product_id AND s.category IS NOT DISTINCT FROM o.category AND s.date = o.date
"""

PRICE_OUTLIER_DAYS_SQL = f"""
WITH {DAYS}, d AS (SELECT product_id, category, date, sum(quantity)::BIGINT AS units, sum(sales_amount) AS sales, sales / units AS price
                   FROM days WHERE product_id IS NOT NULL AND date IS NOT NULL AND quantity > 0 AND sales_amount > 0 AND isfinite(sales_amount)
                   GROUP BY ALL),
m AS (SELECT *, CASE WHEN count(*) OVER b >= 3 THEN median(price) OVER b END AS before, CASE WHEN count(*) OVER a >= 3 THEN median(price) OVER a END AS after
      FROM d WINDOW b AS (PARTITION BY product_id, category ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
                    a AS (PARTITION BY product_id, category ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)),
u AS (SELECT *, CASE WHEN after IS NULL OR greatest(price / before, before / price) <= greatest(price / after, after / price)
                     THEN before ELSE after END AS usual_price FROM m)
SELECT product_id, category, date, units, price, usual_price, price / usual_price AS price_ratio,
       sales - usual_price * units AS revenue_effect
FROM u WHERE greatest(price / usual_price, usual_price / price) >= 1.5
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {DAYS}, m AS (SELECT max(date)[:7] AS after, strftime(CAST(max(date)[:7] || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS before FROM days),
p AS (SELECT category, product_id, coalesce(sum(sales_amount) FILTER (date[:7] = before), 0) AS s0,
             coalesce(sum(sales_amount) FILTER (date[:7] = after), 0) AS s1, coalesce(sum(quantity) FILTER (date[:7] = before), 0) AS q0,
             coalesce(sum(quantity) FILTER (date[:7] = after), 0) AS q1
      FROM days, m WHERE date[:7] IN (before, after) AND quantity IS NOT NULL AND isfinite(sales_amount) GROUP BY ALL)
SELECT category, sum(s0) AS sales_before, sum(s1) AS sales_after,
       round(round(coalesce(sum((s1 / q1 - s0 / q0) * q1) FILTER (q0 > 0 AND q1 > 0), 0), 6), 2) AS price_effect,
       round(round(coalesce(sum((q1 - q0) * s0 / q0) FILTER (q0 > 0 AND q1 > 0), 0), 6), 2) AS volume_effect,
       round(round(coalesce(sum(s1 - s0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0), 6), 2) AS range_effect
FROM p GROUP BY category
"""

CORRECTED_DELIVERIES_SQL = """
WITH t AS (SELECT DISTINCT file_name, arrived_at, regexp_replace(line, '\\r$', '') AS line FROM feed_lines JOIN feed_files USING (file_name)
           WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''),
n AS (SELECT file_name, count(*) AS n FROM t GROUP BY 1),
b AS (SELECT x.file_name, y.file_name AS original_file, y.arrived_at, count(*) AS both_have
      FROM t x JOIN t y ON x.line = y.line AND y.arrived_at < x.arrived_at GROUP BY ALL),
o AS (SELECT b.*, both_have / (n.n + m.n - both_have) AS overlap, n.n - both_have AS added_lines, m.n - both_have AS removed_lines
      FROM b JOIN n ON n.file_name = b.file_name JOIN n m ON m.file_name = original_file)
SELECT file_name, original_file, overlap, added_lines, removed_lines FROM o WHERE overlap >= 0.8
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY overlap DESC, arrived_at, original_file) = 1
"""


def _lenient(fields: str) -> str:
    """Lines read again with displayed amounts, whole decimal numbers and days written month first."""
    number = "[+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?"
    shown = "\\s*(?:\\$[+-]?|[+-]?\\$?)(?:(?:\\d{1,3}(?:,\\d{3})+|\\d+)\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?\\s*"
    day = "^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{4})\\s*$"
    return f"""
SELECT file_name, line_no, f1 AS product_id, f2 AS category,
       coalesce({_amount('f3')}, CASE WHEN regexp_full_match(f3, '{shown}') THEN CAST(regexp_replace(f3, '[$,\\s]', '', 'g') AS DOUBLE) END) AS sales_amount,
       coalesce({_quantity('f4')}, CASE WHEN regexp_full_match(trim(f4), '{number}') AND CAST(trim(f4) AS DOUBLE) = floor(CAST(trim(f4) AS DOUBLE))
                                        THEN TRY_CAST(CAST(trim(f4) AS DOUBLE) AS INTEGER) END) AS quantity,
       coalesce({normalized_day_sql('f5')}, CASE WHEN regexp_matches(f5, '{day}')
                THEN strftime(try_strptime(regexp_extract(f5, '{day}', 3) || '-' || lpad(regexp_extract(f5, '{day}', 1), 2, '0') || '-'
                                           || lpad(regexp_extract(f5, '{day}', 2), 2, '0'), '%Y-%m-%d'), '%Y-%m-%d') END) AS date
FROM ({fields})"""


LOST_SALES_RECOVERY_SQL = f"""
WITH l AS (SELECT * FROM ({_lenient(FEED_FIELDS)}) WHERE (file_name, line_no) IN (SELECT (file_name, line_no) FROM ({LOAD_QUARANTINE_SQL}))
           UNION ALL SELECT * FROM ({_lenient(_fields_of("line_no = 1"))}) WHERE file_name IN (SELECT file_name FROM ({SKIPPED_DATA_LINES_SQL})))
SELECT *, nullif(concat_ws(',', CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN category IS NULL THEN 'category' END,
                           CASE WHEN sales_amount IS NULL THEN 'sales_amount' END, CASE WHEN quantity IS NULL THEN 'quantity' END,
                           CASE WHEN date IS NULL THEN 'date' END), '') AS unresolved
FROM l WHERE file_name NOT IN (SELECT file_name FROM ({REDELIVERED_FILES_SQL}))
"""
