"""Reference SQL (DuckDB dialect) for the sales reports, used to test them."""

from lakeworks.plans.retail_sql import CUSTOMERS_CTE, PROFILES_CTE, SILVER_SALES_CTE

_KEPT_RAW = r"""
kept_raw AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(trim(CustomerId, ' '), '^([+-]?[0-9]+)([.][0-9]+)?$', 1), '') AS BIGINT) AS cid,
    CASE WHEN regexp_full_match(PurchaseDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(PurchaseDate, '%Y-%m-%d') AS DATE) END AS pdate
  FROM raw_sales)
"""

SALES_DAILY_SUMMARY = f"""
WITH {SILVER_SALES_CTE}
SELECT purchase_date, count(*) AS purchases, count(DISTINCT client_id) AS buyers,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(*) FILTER (WHERE price IS NULL) AS unpriced
FROM silver_sales GROUP BY purchase_date
"""

CUSTOMER_PURCHASE_SUMMARY = f"""
WITH {SILVER_SALES_CTE}, {CUSTOMERS_CTE}
SELECT s.client_id, count(*) AS purchases, min(purchase_date) AS first_purchase,
       max(purchase_date) AS last_purchase, CAST(sum(price) AS DECIMAL(20,2)) AS spent,
       s.client_id IN (SELECT client_id FROM silver_customers) AS known
FROM silver_sales s GROUP BY s.client_id
"""

UNKNOWN_BUYERS = f"""
WITH {SILVER_SALES_CTE}, {CUSTOMERS_CTE}
SELECT client_id, count(*) AS purchases FROM silver_sales
WHERE client_id NOT IN (SELECT client_id FROM silver_customers) GROUP BY client_id
"""

TOP_PRODUCTS_PER_STATE = f"""
WITH {SILVER_SALES_CTE}, {CUSTOMERS_CTE},
counts AS (
  SELECT c.state, lower(s.product_name) AS product, count(*) AS purchases
  FROM silver_sales s JOIN silver_customers c ON s.client_id = c.client_id
  WHERE s.product_name IS NOT NULL AND s.product_name <> ''
  GROUP BY 1, 2)
SELECT state, CAST(rank AS INTEGER) AS rank, product, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY purchases DESC, product) AS rank FROM counts)
WHERE rank <= 3
"""

APPROX_DISTINCT_BUYERS_PER_STATE = f"""
WITH {SILVER_SALES_CTE}, {CUSTOMERS_CTE}
SELECT c.state, CAST(count(DISTINCT s.client_id) AS DOUBLE) AS buyers_estimate
FROM silver_sales s JOIN silver_customers c ON s.client_id = c.client_id GROUP BY c.state
"""

REGISTRATION_COHORT_PURCHASES = f"""
WITH {SILVER_SALES_CTE}, {CUSTOMERS_CTE}
SELECT strftime(c.registration_date, '%Y-%m') AS cohort, strftime(s.purchase_date, '%Y-%m') AS month,
       count(DISTINCT s.client_id) AS buyers, count(*) AS purchases,
       CAST(sum(s.price) AS DECIMAL(20,2)) AS revenue
FROM silver_sales s JOIN silver_customers c ON s.client_id = c.client_id
WHERE c.registration_date IS NOT NULL GROUP BY 1, 2
"""

SALES_QUARANTINE = f"""
WITH {_KEPT_RAW}
SELECT CustomerId, PurchaseDate, Product, Price, source_file,
       CASE WHEN cid IS NULL AND pdate IS NULL THEN 'both' WHEN cid IS NULL THEN 'client_id'
            ELSE 'purchase_date' END AS reason
FROM kept_raw WHERE cid IS NULL OR pdate IS NULL
"""

SALES_LATE_ARRIVALS = f"""
WITH {_KEPT_RAW},
landed AS (
  SELECT pdate, CAST(try_strptime(regexp_extract(source_file, '(^|/)raw/sales/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2),
                      '%Y-%m-%d') AS DATE) AS landing_date
  FROM kept_raw WHERE cid IS NOT NULL AND pdate IS NOT NULL)
SELECT landing_date, pdate AS purchase_date, CAST(date_diff('day', pdate, landing_date) AS INTEGER) AS days_late,
       count(*) AS rows
FROM landed WHERE landing_date > pdate GROUP BY 1, 2
"""

RAW_SALES_REPEATS = """
SELECT CustomerId, PurchaseDate, Product, Price, source_file, count(*) AS copies
FROM raw_sales GROUP BY ALL HAVING count(*) >= 2
"""

PRICE_CLEANING_AUDIT = f"""
WITH {_KEPT_RAW},
texts AS (
  SELECT Price AS raw_price,
         TRY_CAST(NULLIF(regexp_replace(Price, '[^0-9.]', '', 'g'), '') AS DECIMAL(10,2)) AS price,
         count(*) AS rows
  FROM kept_raw WHERE cid IS NOT NULL AND pdate IS NOT NULL AND Price IS NOT NULL GROUP BY 1, 2)
SELECT raw_price, price,
       CASE WHEN price IS NULL THEN 'unreadable' WHEN contains(raw_price, '-') THEN 'sign_dropped'
            ELSE 'comma_dropped' END AS issue,
       rows
FROM texts WHERE price IS NULL OR contains(raw_price, '-') OR contains(raw_price, ',')
"""
