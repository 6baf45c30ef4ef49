-- One history row per table and day: the largest count, then the latest condition date.
SELECT schema_name, table_name, record_count, count_date, condition_date, strftime(count_date, '%Y-%m') AS month
FROM count_history
QUALIFY row_number() OVER (
    PARTITION BY schema_name, table_name, count_date ORDER BY record_count DESC, condition_date DESC NULLS LAST) = 1
