-- Sessions per device reaching each funnel step (all earlier steps present, any order).
WITH first_docs AS (SELECT * FROM user_sessions_src QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1),
steps AS (SELECT * FROM (VALUES (1, 'login'), (2, 'view_product'), (3, 'add_to_cart'), (4, 'checkout')) t(step_number, step)),
flags AS (
  SELECT device,
         coalesce(list_contains(actions, 'login'), false) AS s1,
         coalesce(list_contains(actions, 'view_product'), false) AS s2,
         coalesce(list_contains(actions, 'add_to_cart'), false) AS s3,
         coalesce(list_contains(actions, 'checkout'), false) AS s4
  FROM first_docs
)
SELECT f.device, CAST(st.step_number AS INTEGER) AS step_number, st.step,
       count(*) FILTER (WHERE s1 AND (st.step_number < 2 OR s2) AND (st.step_number < 3 OR s3) AND (st.step_number < 4 OR s4))::BIGINT AS sessions
FROM flags f CROSS JOIN steps st
GROUP BY f.device, st.step_number, st.step
