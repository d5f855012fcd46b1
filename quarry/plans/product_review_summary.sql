-- Reviews, mean rating, outcome counts and distinct reviewers per product.
WITH first_docs AS (SELECT * FROM moderation_queue_src QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _id) = 1)
SELECT product_id, count(*)::BIGINT AS reviews, avg(rating)::DOUBLE AS avg_rating,
       count(*) FILTER (WHERE moderation_status = 'approved')::BIGINT AS approved,
       count(*) FILTER (WHERE moderation_status = 'rejected')::BIGINT AS rejected,
       count(*) FILTER (WHERE moderation_status = 'pending')::BIGINT AS pending,
       count(DISTINCT user_id)::BIGINT AS reviewers
FROM first_docs GROUP BY product_id
