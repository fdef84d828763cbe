"""Reference SQL (DuckDB dialect) for the rental analytics, used to test them."""

FILMS_PER_CATEGORY = """
SELECT c.name, count(*) AS film_count
FROM film_category fc JOIN category c ON fc.category_id = c.category_id
WHERE fc.film_id IN (SELECT film_id FROM film)
GROUP BY c.name
"""

FILM_LINKS_PER_CATEGORY = """
SELECT c.name AS category, count(fc.film_id) AS films_cnt
FROM film_category fc JOIN category c ON fc.category_id = c.category_id
WHERE fc.film_id IS NOT NULL
GROUP BY c.name
"""

UNSTOCKED_FILMS = """
SELECT film_id, title FROM film WHERE film_id NOT IN (SELECT film_id FROM inventory) ORDER BY film_id
"""

ACTOR_APPEARANCES_PER_CATEGORY = """
SELECT a.actor_id, a.first_name, a.last_name, c.name AS category, count(*) AS appearances
FROM actor a JOIN film_actor fa ON a.actor_id = fa.actor_id
JOIN film_category fc ON fa.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
GROUP BY a.actor_id, a.first_name, a.last_name, c.name
"""

TOP_ACTORS_PER_CATEGORY = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, actor_id, first_name, last_name, appearances FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY appearances DESC, actor_id) AS rank
  FROM ({ACTOR_APPEARANCES_PER_CATEGORY}))
WHERE rank <= 3
"""

CATEGORY_REVENUE_BY_MONTH = """
SELECT c.name AS category, strftime(p.payment_date, '%Y-%m') AS month,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(*) AS payments
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_category fc ON i.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
GROUP BY 1, 2
"""

STORE_DAILY_RENTALS = """
WITH paid AS (SELECT rental_id, sum(amount) AS amount FROM payment WHERE rental_id IS NOT NULL GROUP BY 1)
SELECT i.store_id, CAST(r.rental_date AS DATE) AS day, count(*) AS rentals,
       CAST(coalesce(sum(paid.amount), 0) AS DECIMAL(15,2)) AS revenue
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN paid ON r.rental_id = paid.rental_id
GROUP BY 1, 2
"""

FILM_RENTAL_COUNTS = """
SELECT f.film_id, f.title,
       (SELECT count(*) FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
        WHERE i.film_id = f.film_id) AS rentals,
       CAST(coalesce((SELECT sum(p.amount) FROM payment p JOIN rental r ON p.rental_id = r.rental_id
        JOIN inventory i ON r.inventory_id = i.inventory_id WHERE i.film_id = f.film_id), 0)
        AS DECIMAL(15,2)) AS revenue
FROM film f
"""

CUSTOMER_RENTAL_SUMMARY = """
WITH ids AS (SELECT customer_id FROM rental UNION SELECT customer_id FROM payment)
SELECT ids.customer_id,
       (SELECT count(*) FROM rental r WHERE r.customer_id = ids.customer_id) AS rentals,
       (SELECT min(rental_date) FROM rental r WHERE r.customer_id = ids.customer_id) AS first_rental_at,
       (SELECT max(rental_date) FROM rental r WHERE r.customer_id = ids.customer_id) AS last_rental_at,
       CAST(coalesce((SELECT sum(amount) FROM payment p WHERE p.customer_id = ids.customer_id), 0)
            AS DECIMAL(15,2)) AS paid
FROM ids
"""

FILMS_NEVER_RENTED = """
SELECT f.film_id, f.title, count(*) AS copies
FROM film f JOIN inventory i ON f.film_id = i.film_id
GROUP BY f.film_id, f.title
HAVING count(*) FILTER (WHERE i.inventory_id IN (SELECT inventory_id FROM rental)) = 0
"""

STORE_CATEGORY_STOCK = """
WITH names AS (SELECT DISTINCT fc.film_id, c.name FROM film_category fc
               JOIN category c ON fc.category_id = c.category_id)
SELECT i.store_id, n.name AS category, count(*) AS copies, count(DISTINCT i.film_id) AS films
FROM inventory i JOIN names n ON i.film_id = n.film_id
GROUP BY 1, 2
"""

TOP_FILMS_PER_CATEGORY = """
WITH names AS (SELECT DISTINCT fc.film_id, c.name FROM film_category fc
               JOIN category c ON fc.category_id = c.category_id),
counts AS (SELECT i.film_id, count(*) AS rentals FROM rental r
           JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1),
ranked AS (
  SELECT n.name AS category, f.film_id, f.title, coalesce(c.rentals, 0) AS rentals,
         row_number() OVER (PARTITION BY n.name ORDER BY coalesce(c.rentals, 0) DESC, f.film_id) AS rank
  FROM names n JOIN film f ON n.film_id = f.film_id LEFT JOIN counts c ON f.film_id = c.film_id)
SELECT category, CAST(rank AS INTEGER) AS rank, film_id, title, rentals FROM ranked WHERE rank <= 3
"""

RENTALS_WITHOUT_PAYMENT = """
SELECT rental_id, rental_date, customer_id, staff_id FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""

RENTAL_TIME_ANOMALIES = """
SELECT 'return_before_rental' AS kind, rental_id AS id, rental_id, rental_date AS at, return_date AS other_at
FROM rental WHERE return_date < rental_date
UNION ALL
SELECT 'payment_before_rental', p.payment_id, p.rental_id, r.rental_date, p.payment_date
FROM payment p JOIN rental r ON p.rental_id = r.rental_id WHERE p.payment_date < r.rental_date
"""

OVERDUE_RENTALS = """
SELECT rental_id, film_id, due_at, returned,
       CAST(date_diff('day', CAST(due_at AS DATE), CAST(end_at AS DATE)) AS INTEGER) AS days_late
FROM (
  SELECT r.rental_id, f.film_id, r.rental_date + to_days(f.rental_duration) AS due_at,
         coalesce(r.return_date, TIMESTAMP '2022-10-01 00:00:00') AS end_at,
         r.return_date IS NOT NULL AS returned
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id)
WHERE end_at > due_at
"""

RENTAL_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["film", "category", "film_category", "actor", "film_actor", "inventory", "rental", "payment"])

CATEGORY_REVENUE = f"""
SELECT category, CAST(sum(revenue) AS DECIMAL(15,2)) AS revenue, sum(payments) AS payments
FROM ({CATEGORY_REVENUE_BY_MONTH}) GROUP BY category
"""
