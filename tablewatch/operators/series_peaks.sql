-- Peak value and earliest peak day of each daily activity measure over a range.
WITH days AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(DATE '${start_date}', DATE '${end_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
), counts AS (
    SELECT CAST(event_ts AS DATE) AS date,
        count(DISTINCT party_id) AS p, count(DISTINCT feature_name) AS f
    FROM activity_log
    WHERE event_ts IS NOT NULL
    GROUP BY 1
), filled AS (
    SELECT days.date, coalesce(p, 0) AS p, coalesce(f, 0) AS f
    FROM days LEFT JOIN counts USING (date)
), long AS (
    SELECT 'unique_party_count' AS measure, p AS value, date FROM filled
    UNION ALL
    SELECT 'unique_feature_count', f, date FROM filled
)
SELECT measure, CAST(max(value) AS BIGINT) AS peak_value, arg_min(date, (-value, date)) AS peak_date
FROM long
GROUP BY measure
