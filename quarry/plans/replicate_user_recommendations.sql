-- First document per user with product count and product list text.
SELECT user_id, CAST(len(recommended_products) AS INTEGER) AS recommended_count,
       coalesce(array_to_string(recommended_products, ', '), '') AS recommended_products_list,
       try_cast(replace(last_updated, 'Z', '') AS TIMESTAMP) AS last_updated
FROM user_recommendations_src
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _id) = 1
