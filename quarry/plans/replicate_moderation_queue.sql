-- First document per review with flags as list text.
SELECT review_id, user_id, product_id, review_text, rating, moderation_status,
       coalesce(array_to_string(flags, ', '), '') AS flags_list, try_cast(replace(submitted_at, 'Z', '') AS TIMESTAMP) AS submitted_at
FROM moderation_queue_src
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _id) = 1
