-- Registry entries without a history row for the counted day.
SELECT DISTINCT r.schema_name, r.table_name, r.condition_column
FROM watch_registry r
WHERE NOT EXISTS (
    SELECT 1 FROM count_history h
    WHERE h.schema_name = r.schema_name AND h.table_name = r.table_name
      AND h.count_date = DATE '${count_date}'
)
