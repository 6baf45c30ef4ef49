-- Rule trend report plus one row per series not profiled on the report day.
WITH scoped AS (
    SELECT * FROM rule_history WHERE count_date <= DATE '${report_day}'
), trailed AS (
    SELECT *,
        round((avg(record_count) OVER (
            PARTITION BY schema_name, table_name
            ORDER BY count_date, record_count
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS trail
    FROM scoped
), series AS (
    SELECT schema_name, table_name, max(trail) AS peak, max(count_date) AS last_date
    FROM trailed GROUP BY schema_name, table_name
), rows_on_day AS (
    SELECT t.schema_name, t.table_name, t.record_count, s.peak, s.last_date
    FROM trailed t JOIN series s USING (schema_name, table_name)
    WHERE t.count_date = DATE '${report_day}'
    UNION ALL
    SELECT schema_name, table_name, NULL, peak, last_date
    FROM series WHERE last_date < DATE '${report_day}'
)
SELECT schema_name, table_name, CAST(record_count AS BIGINT) AS record_count,
    peak AS latest_7_day_avg,
    CASE WHEN peak IS NULL OR peak = 0 OR record_count IS NULL THEN NULL
         ELSE round((record_count / peak * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS percent_of_average,
    CAST(DATE '${as_of}' - last_date AS INTEGER) AS days_since_last_count
FROM rows_on_day
ORDER BY schema_name, table_name
