-- Purchases, exact revenue, mean amount and purchase span per product.
WITH events AS (
  SELECT event_id, try_cast(replace(timestamp, 'Z', '') AS TIMESTAMP) AS timestamp, event_type,
         details.page AS page, details.element AS element, details.product_id AS product_id,
         details.amount::DOUBLE AS amount, details.query AS query, details.code::INTEGER AS error_code
  FROM event_logs_src
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id) = 1
)
SELECT product_id, count(*)::BIGINT AS purchases, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       avg(amount)::DOUBLE AS avg_amount, min(timestamp) AS first_purchase, max(timestamp) AS last_purchase
FROM events WHERE event_type = 'purchase' GROUP BY 1
