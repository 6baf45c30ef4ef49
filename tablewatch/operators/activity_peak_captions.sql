-- Caption at the peak of each daily activity series.
WITH days AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(DATE '${start_date}', DATE '${end_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
), counts AS (
    SELECT date, count(DISTINCT party_id) AS p, count(DISTINCT feature_name) AS f
    FROM days LEFT JOIN activity_log ON CAST(event_ts AS DATE) = date
    GROUP BY date
)
(SELECT 'unique_party_count' AS measure, date AS peak_date, 'Max Party IDs: ' || p AS caption FROM counts ORDER BY p DESC, date LIMIT 1)
UNION ALL
(SELECT 'unique_feature_count', date, 'Max Features: ' || f FROM counts ORDER BY f DESC, date LIMIT 1)
