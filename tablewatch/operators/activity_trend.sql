-- Daily distinct counts for each day of a range (0 when idle), with the earliest peak day flagged.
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
    SELECT days.date, CAST(coalesce(p, 0) AS BIGINT) AS unique_party_count,
        CAST(coalesce(f, 0) AS BIGINT) AS unique_feature_count
    FROM days LEFT JOIN counts USING (date)
), ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY unique_party_count DESC, date) AS party_rank,
        row_number() OVER (ORDER BY unique_feature_count DESC, date) AS feature_rank
    FROM filled
)
SELECT date, unique_party_count, unique_feature_count,
    party_rank = 1 AS party_peak, feature_rank = 1 AS feature_peak
FROM ranked
