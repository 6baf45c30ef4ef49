WITH RECURSIVE daily AS (
    SELECT schema_name, table_name, count_date, max(record_count) AS day_count
    FROM count_history
    WHERE count_date < DATE '${as_of}'
    GROUP BY schema_name, table_name, count_date
), placed AS (
    SELECT *, dayofweek(count_date) AS weekday,
        row_number() OVER (PARTITION BY schema_name, table_name, dayofweek(count_date) ORDER BY count_date) AS place
    FROM daily
), judged AS (
    SELECT schema_name, table_name, weekday, place, count_date, [day_count] AS normal, CAST(NULL AS DOUBLE) AS missing
    FROM placed
    WHERE place = 1
    UNION ALL
    SELECT p.schema_name, p.table_name, p.weekday, p.place, p.count_date,
        CASE WHEN p.day_count < list_avg(j.normal) / 2 THEN j.normal ELSE list_append(j.normal, p.day_count)[-4:] END,
        CASE WHEN p.day_count < list_avg(j.normal) / 2 THEN list_avg(j.normal) - p.day_count END
    FROM judged j
    JOIN placed p ON p.schema_name = j.schema_name AND p.table_name = j.table_name AND p.weekday = j.weekday AND p.place = j.place + 1
), runs AS (
    SELECT *,
        count(*) FILTER (WHERE missing IS NULL) OVER (PARTITION BY schema_name, table_name ORDER BY count_date) AS passed,
        max(count_date) OVER (PARTITION BY schema_name, table_name) AS last_date
    FROM judged
)
SELECT schema_name, table_name, min(count_date) AS start_date, max(count_date) AS end_date,
    CAST(count(*) AS INTEGER) AS low_days, sum(missing) AS missing_rows, max(count_date) = max(last_date) AS ongoing
FROM runs
WHERE missing IS NOT NULL
GROUP BY schema_name, table_name, passed
