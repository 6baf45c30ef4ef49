-- Every history row with the rounded mean count of the up to seven rows before it.
SELECT schema_name, table_name, count_date, record_count,
    round((avg(record_count) OVER (
        PARTITION BY schema_name, table_name
        ORDER BY count_date, record_count, condition_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS trailing_7_day_avg
FROM count_history
