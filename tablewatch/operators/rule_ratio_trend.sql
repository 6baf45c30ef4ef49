-- Share of rows passing each table's rule on the report day against the seven profiles before it.
WITH trailed AS (
    SELECT *, round(avg(condition_ratio) OVER (
        PARTITION BY schema_name, table_name ORDER BY count_date, record_count, condition_ratio
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 6) AS trailing_ratio
    FROM rule_history WHERE count_date <= DATE '${as_of}'
)
SELECT schema_name, table_name, record_count, condition_ratio, trailing_ratio,
    round(condition_ratio - trailing_ratio, 6) AS ratio_drift
FROM trailed WHERE count_date = DATE '${as_of}' ORDER BY schema_name, table_name
