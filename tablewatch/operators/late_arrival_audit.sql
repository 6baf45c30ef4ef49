-- Rows per event day split by the day they were loaded relative to the event day.
WITH lagged AS (
    SELECT CAST(event_ts AS DATE) AS event_date,
        CAST(CAST(ingested_at AS DATE) - CAST(event_ts AS DATE) AS INTEGER) AS lag
    FROM activity_log
    WHERE event_ts IS NOT NULL
)
SELECT event_date,
    count(*) AS total_rows,
    count(*) FILTER (WHERE lag = 0) AS same_day_rows,
    count(*) FILTER (WHERE lag = 1) AS next_day_rows,
    count(*) FILTER (WHERE lag > 1) AS later_rows,
    count(*) FILTER (WHERE lag < 0) AS early_rows
FROM lagged
GROUP BY event_date
