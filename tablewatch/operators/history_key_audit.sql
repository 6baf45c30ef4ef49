-- History keys held by more than one row, with the spread of their counts.
SELECT schema_name, table_name, count_date,
    count(*) AS row_count,
    count(DISTINCT record_count) AS distinct_counts,
    min(record_count) AS min_count,
    max(record_count) AS max_count
FROM count_history
GROUP BY schema_name, table_name, count_date
HAVING count(*) > 1
