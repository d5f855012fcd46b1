-- Row count of every input table.
SELECT 'iot_readings' AS table_name, count(*)::BIGINT AS row_count FROM iot_readings
UNION ALL
SELECT 'temperature_readings' AS table_name, count(*)::BIGINT AS row_count FROM temperature_readings
UNION ALL
SELECT 'user_sessions_src' AS table_name, count(*)::BIGINT AS row_count FROM user_sessions_src
UNION ALL
SELECT 'event_logs_src' AS table_name, count(*)::BIGINT AS row_count FROM event_logs_src
UNION ALL
SELECT 'support_tickets_src' AS table_name, count(*)::BIGINT AS row_count FROM support_tickets_src
UNION ALL
SELECT 'user_recommendations_src' AS table_name, count(*)::BIGINT AS row_count FROM user_recommendations_src
UNION ALL
SELECT 'moderation_queue_src' AS table_name, count(*)::BIGINT AS row_count FROM moderation_queue_src
UNION ALL
SELECT 'nutrition_xml' AS table_name, count(*)::BIGINT AS row_count FROM nutrition_xml
UNION ALL
SELECT 'pets_json' AS table_name, count(*)::BIGINT AS row_count FROM pets_json
