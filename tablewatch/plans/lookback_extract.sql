-- Sales rows dated in the lookback window, with audit and month columns.
WITH dated AS (
    SELECT *, CAST(try_strptime(regexp_extract(trim(event_date), '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$$', 1), '%Y-%m-%d') AS DATE) AS d
    FROM sale_events
)
SELECT d AS event_date, region, sales, quantity,
    TIMESTAMP '${run_ts}' AS processing_time,
    CAST(date_trunc('month', d) AS TIMESTAMP) AS month_partition
FROM dated
WHERE d BETWEEN DATE '${as_of}' - ${days_lookback} AND DATE '${as_of}'
