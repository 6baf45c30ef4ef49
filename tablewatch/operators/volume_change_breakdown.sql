-- Rows of the report day and of an average day of the week before, by segment of three columns.
WITH sales AS (
    SELECT CAST(try_strptime(regexp_extract(trim(event_date), '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$$', 1), '%Y-%m-%d') AS DATE) AS day, region
    FROM sale_events
), segments AS (
    SELECT 'sale_events' AS table_name, 'region' AS column_name, region AS segment, day FROM sales
    UNION ALL SELECT 'activity_log', 'channel', channel, CAST(event_ts AS DATE) FROM activity_log
    UNION ALL SELECT 'activity_log', 'feature_name', feature_name, CAST(event_ts AS DATE) FROM activity_log
)
SELECT table_name, column_name, lower(trim(segment)) AS segment, count(*) FILTER (day = DATE '${report_day}') AS day_count,
    count(*) FILTER (day < DATE '${report_day}') / 7 AS week_average,
    count(*) FILTER (day = DATE '${report_day}') - count(*) FILTER (day < DATE '${report_day}') / 7 AS change
FROM segments WHERE day BETWEEN DATE '${report_day}' - 7 AND DATE '${report_day}'
GROUP BY 1, 2, 3
