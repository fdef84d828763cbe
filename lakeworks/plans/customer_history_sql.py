"""Reference SQL (DuckDB dialect) for the customer history jobs, used to test them."""

from lakeworks.plans.retail_sql import CUSTOMERS_CTE, PROFILES_CTE

_PER_DATE = f"""
{CUSTOMERS_CTE},
per_date AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id, snapshot_date ORDER BY
        first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST,
        registration_date ASC NULLS LAST, state ASC NULLS LAST) AS rn
    FROM customers_cleaned) WHERE rn = 1),
with_prev AS (
  SELECT *,
    lag(snapshot_date) OVER w AS previous_date,
    first_name IS DISTINCT FROM lag(first_name) OVER w AS d_first_name,
    last_name IS DISTINCT FROM lag(last_name) OVER w AS d_last_name,
    email IS DISTINCT FROM lag(email) OVER w AS d_email,
    registration_date IS DISTINCT FROM lag(registration_date) OVER w AS d_registration_date,
    state IS DISTINCT FROM lag(state) OVER w AS d_state
  FROM per_date WINDOW w AS (PARTITION BY client_id ORDER BY snapshot_date))
"""

CUSTOMER_SNAPSHOT_CHANGES = f"""
WITH {_PER_DATE}
SELECT client_id, snapshot_date, previous_date,
       list_filter([CASE WHEN d_first_name THEN 'first_name' END, CASE WHEN d_last_name THEN 'last_name' END,
                    CASE WHEN d_email THEN 'email' END,
                    CASE WHEN d_registration_date THEN 'registration_date' END,
                    CASE WHEN d_state THEN 'state' END], lambda x: x IS NOT NULL) AS changed
FROM with_prev
WHERE previous_date IS NOT NULL
  AND (d_first_name OR d_last_name OR d_email OR d_registration_date OR d_state)
"""

CUSTOMER_HISTORY_SCD2 = f"""
WITH {_PER_DATE},
flagged AS (
  SELECT *, sum(CASE WHEN previous_date IS NULL OR d_first_name OR d_last_name OR d_email
                          OR d_registration_date OR d_state THEN 1 ELSE 0 END)
            OVER (PARTITION BY client_id ORDER BY snapshot_date) AS version
  FROM with_prev),
versions AS (
  SELECT client_id, version, min(snapshot_date) AS valid_from,
         arg_min(first_name, snapshot_date) AS first_name, arg_min(last_name, snapshot_date) AS last_name,
         arg_min(email, snapshot_date) AS email, arg_min(registration_date, snapshot_date) AS registration_date,
         arg_min(state, snapshot_date) AS state
  FROM flagged GROUP BY client_id, version)
SELECT client_id, first_name, last_name, email, registration_date, state, valid_from,
       lead(valid_from) OVER (PARTITION BY client_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY client_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
"""

CUSTOMERS_DROPPED_FROM_LATEST = f"""
WITH {CUSTOMERS_CTE}
SELECT client_id, max(snapshot_date) AS last_seen FROM customers_cleaned GROUP BY client_id
HAVING max(snapshot_date) < (SELECT max(snapshot_date) FROM customers_cleaned)
"""

NEW_CUSTOMERS_PER_SNAPSHOT = f"""
WITH {CUSTOMERS_CTE},
firsts AS (SELECT client_id, min(snapshot_date) AS first_date FROM customers_cleaned GROUP BY 1)
SELECT c.snapshot_date, count(DISTINCT c.client_id) AS clients,
       count(DISTINCT CASE WHEN f.first_date = c.snapshot_date THEN c.client_id END) AS new_clients
FROM customers_cleaned c JOIN firsts f ON c.client_id = f.client_id GROUP BY 1
"""

CUSTOMERS_WITHOUT_PROFILE = f"""
WITH {CUSTOMERS_CTE}, {PROFILES_CTE}
SELECT client_id, email FROM silver_customers c
WHERE c.email IS NULL OR NOT EXISTS (SELECT 1 FROM silver_profiles p WHERE lower(p.email) = lower(c.email))
"""

PROFILE_EMAIL_CONFLICTS = f"""
WITH {PROFILES_CTE}
SELECT email, count(*) AS profiles,
       count(DISTINCT (full_name, state, birth_date, phone_number)) AS variants
FROM silver_profiles GROUP BY email HAVING count(*) >= 2
"""

