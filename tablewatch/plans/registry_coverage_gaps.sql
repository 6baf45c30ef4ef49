-- Days of the history's span without a count per registry table, as ranges.
WITH span AS (
    SELECT min(count_date) AS first_day, DATE '${as_of}' - 1 AS last_day FROM count_history
), missing AS (
    SELECT schema_name, table_name, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT schema_name, table_name FROM fleet_registry), span,
        unnest(generate_series(first_day::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY)) AS t(d)
    EXCEPT SELECT schema_name, table_name, count_date FROM count_history
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY schema_name, table_name ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT schema_name, table_name, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days
FROM runs GROUP BY schema_name, table_name, run
