-- Customers holding at least one percent of all clean orders, with their order counts.
WITH c AS (SELECT customer_id, count(*) AS orders FROM clean GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM clean)
SELECT customer_id, orders, orders / n.n AS share
FROM c, n WHERE orders >= 0.01 * n.n
ORDER BY orders DESC, customer_id
