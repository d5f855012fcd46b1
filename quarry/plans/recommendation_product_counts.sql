-- Users, mentions and mean 1-based list position per recommended product.
WITH first_docs AS (SELECT * FROM user_recommendations_src QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _id) = 1),
items AS (SELECT user_id, generate_subscripts(recommended_products, 1) AS pos, unnest(recommended_products) AS product_id FROM first_docs)
SELECT product_id, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS mentions, avg(pos)::DOUBLE AS avg_position
FROM items WHERE product_id IS NOT NULL GROUP BY product_id
