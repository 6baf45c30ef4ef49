-- Distinct parties and features over the seven days up to each day of a range.
WITH days AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(DATE '${start_date}', DATE '${end_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
), log AS (
    SELECT DISTINCT CAST(event_ts AS DATE) AS day, party_id, feature_name FROM activity_log WHERE event_ts IS NOT NULL
)
SELECT date, count(DISTINCT party_id) AS weekly_party_count, count(DISTINCT feature_name) AS weekly_feature_count
FROM days LEFT JOIN log ON day BETWEEN date - 6 AND date
GROUP BY date
