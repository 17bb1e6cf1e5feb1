-- Null values per column of the raw messages.
SELECT 'msg_id' AS column_name, count(*) FILTER (WHERE msg_id IS NULL)::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM sms_messages
UNION ALL
SELECT 'v1' AS column_name, count(*) FILTER (WHERE v1 IS NULL)::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM sms_messages
UNION ALL
SELECT 'v2' AS column_name, count(*) FILTER (WHERE v2 IS NULL)::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM sms_messages
UNION ALL
SELECT 'v3' AS column_name, count(*) FILTER (WHERE v3 IS NULL)::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM sms_messages
UNION ALL
SELECT 'v4' AS column_name, count(*) FILTER (WHERE v4 IS NULL)::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM sms_messages
UNION ALL
SELECT 'v5' AS column_name, count(*) FILTER (WHERE v5 IS NULL)::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM sms_messages
