-- Every history row's report as of its own run date (count_date + 1).
WITH trailed AS (
    SELECT *,
        round((avg(record_count) OVER (
            PARTITION BY schema_name, table_name
            ORDER BY count_date, record_count, condition_date
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS trail
    FROM count_history
), running AS (
    SELECT *,
        max(trail) OVER (PARTITION BY schema_name, table_name ORDER BY count_date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
        min(count_date) OVER (PARTITION BY schema_name, table_name) AS first_date
    FROM trailed
)
SELECT schema_name, table_name, count_date, record_count,
    peak AS latest_7_day_avg,
    CASE WHEN peak IS NULL OR peak = 0 THEN NULL
         ELSE round((record_count / peak * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS percent_of_average,
    CAST(count_date + 1 - first_date AS INTEGER) AS days_since_last_count
FROM running
