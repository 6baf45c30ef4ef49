-- Trend report whose trailing window is the seven calendar days before each row.
WITH scoped AS (
    SELECT * FROM count_history WHERE count_date <= DATE '${report_day}'
), trailed AS (
    SELECT *,
        round((avg(record_count) OVER (
            PARTITION BY schema_name, table_name
            ORDER BY count_date
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS trail
    FROM scoped
), stats AS (
    SELECT *,
        max(trail) OVER (PARTITION BY schema_name, table_name) AS peak,
        min(count_date) OVER (PARTITION BY schema_name, table_name) AS first_date
    FROM trailed
)
SELECT schema_name, table_name, record_count,
    peak AS latest_7_day_avg,
    CASE WHEN peak IS NULL OR peak = 0 THEN NULL
         ELSE round((record_count / peak * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS percent_of_average,
    CAST(DATE '${as_of}' - first_date AS INTEGER) AS days_since_last_count,
    condition_date
FROM stats
WHERE count_date = DATE '${report_day}'
ORDER BY schema_name, table_name
