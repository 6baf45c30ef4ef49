-- Bar-chart data of the rule trend report, worst first.
WITH report AS (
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
        peak AS latest_7_day_avg,
        CASE WHEN peak IS NULL OR peak = 0 THEN NULL
             ELSE round((record_count / peak * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS percent_of_average,
        CAST(DATE '${as_of}' - first_date AS INTEGER) AS days_since_last_count
    FROM stats
    WHERE count_date = DATE '${report_day}'
)
SELECT schema_name || '.' || table_name AS ${name_column},
    record_count, latest_7_day_avg, percent_of_average,
    CASE WHEN latest_7_day_avg IS NULL THEN CAST(record_count AS DOUBLE)
         ELSE greatest(CAST(record_count AS DOUBLE), latest_7_day_avg) END AS bar_extent,
    CASE WHEN percent_of_average IS NULL THEN NULL
         ELSE regexp_replace(CAST(CAST(percent_of_average AS DECIMAL(38, 2)) AS VARCHAR), '0$$', '') || '%' END AS percent_label
FROM report
ORDER BY percent_of_average ASC NULLS LAST, ${name_column} ASC NULLS LAST, record_count ASC NULLS LAST
