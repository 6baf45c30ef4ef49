-- Rule trend report whose baseline is the report row's own trailing average.
WITH scoped AS (
    SELECT * FROM rule_history WHERE count_date <= DATE '${report_day}'
), trailed AS (
    SELECT *,
        round((avg(record_count) OVER (
            PARTITION BY schema_name, table_name
            ORDER BY count_date, record_count
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS trail
    FROM scoped
), stats AS (
    SELECT *,
        max(trail) OVER (PARTITION BY schema_name, table_name) AS peak,
        min(count_date) OVER (PARTITION BY schema_name, table_name) AS first_date
    FROM trailed
)
SELECT schema_name, table_name, record_count,
    trail AS latest_7_day_avg,
    CASE WHEN trail IS NULL OR trail = 0 THEN NULL
         ELSE round((record_count / trail * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS percent_of_average,
    CAST(DATE '${as_of}' - first_date AS INTEGER) AS days_since_last_count
FROM stats
WHERE count_date = DATE '${report_day}'
ORDER BY schema_name, table_name
