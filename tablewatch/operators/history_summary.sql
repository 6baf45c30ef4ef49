-- Per series up to the report day: peak baseline, oldest and newest ages, newest date, rows.
WITH trailed AS (
    SELECT *,
        round((avg(record_count) OVER (
            PARTITION BY schema_name, table_name
            ORDER BY count_date, record_count, condition_date
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS trail
    FROM count_history WHERE count_date <= DATE '${report_day}'
)
SELECT schema_name, table_name,
    max(trail) AS latest_7_day_avg,
    CAST(DATE '${as_of}' - min(count_date) AS INTEGER) AS days_since_last_count,
    CAST(DATE '${as_of}' - max(count_date) AS INTEGER) AS days_since_newest_count,
    max(count_date) AS last_count_date,
    count(*) AS history_rows
FROM trailed
GROUP BY schema_name, table_name
