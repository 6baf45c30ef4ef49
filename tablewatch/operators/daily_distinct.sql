-- Distinct non-NULL parties and features per calendar day of event_ts.
SELECT CAST(event_ts AS DATE) AS date,
    count(DISTINCT party_id) AS unique_party_count,
    count(DISTINCT feature_name) AS unique_feature_count
FROM activity_log
WHERE event_ts IS NOT NULL
GROUP BY 1
