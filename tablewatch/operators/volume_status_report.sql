-- Trend rows, stale tables included, with a status derived per row and a banner coloured by it.
WITH report AS (
    WITH scoped AS (
        SELECT * FROM count_history WHERE count_date <= DATE '${report_day}'
    ), trailed AS (
        SELECT *,
            row_number() OVER (PARTITION BY schema_name, table_name ORDER BY count_date, record_count, condition_date) AS place,
            round((avg(record_count) OVER (
                PARTITION BY schema_name, table_name
                ORDER BY count_date, record_count, condition_date
                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS trail
        FROM scoped
    ), series AS (
        SELECT schema_name, table_name, trail AS newest, count_date AS last_date
        FROM trailed
        QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY count_date DESC, place DESC) = 1
    ), rows_on_day AS (
        SELECT t.schema_name, t.table_name, t.record_count, t.condition_date, t.trail AS base, s.last_date
        FROM trailed t JOIN series s USING (schema_name, table_name)
        WHERE t.count_date = DATE '${report_day}'
        UNION ALL
        SELECT schema_name, table_name, NULL, NULL, newest, last_date
        FROM series WHERE last_date < DATE '${report_day}'
    )
    SELECT schema_name, table_name, CAST(record_count AS BIGINT) AS record_count,
        base AS latest_7_day_avg,
        CASE WHEN base IS NULL OR base = 0 OR record_count IS NULL THEN NULL
             ELSE round((record_count / base * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS percent_of_average,
        CAST(DATE '${as_of}' - last_date AS INTEGER) AS days_since_last_count,
        CAST(condition_date AS DATE) AS condition_date
    FROM rows_on_day
), flagged AS (
    SELECT *,
        CASE WHEN record_count IS NULL THEN 'stale'
             WHEN record_count = 0 THEN 'outage'
             WHEN latest_7_day_avg IS NULL OR latest_7_day_avg = 0 THEN 'new'
             WHEN percent_of_average < ${low_percent} THEN 'drop'
             WHEN percent_of_average > ${high_percent} THEN 'spike'
             ELSE 'ok' END AS report_status
    FROM report
)
SELECT schema_name, table_name, record_count, latest_7_day_avg, percent_of_average,
    days_since_last_count, condition_date,
    '<p class="table-status" role="status"><mark style="color:' || CASE report_status WHEN 'ok' THEN '#3c763d' WHEN 'new' THEN '#31708f' WHEN 'stale' THEN '#8a6d3b' WHEN 'outage' THEN '#a94442' WHEN 'drop' THEN '#a94442' WHEN 'spike' THEN '#8a6d3b' END
    || ';background:none;border:1px dashed ' || CASE report_status WHEN 'ok' THEN '#5cb85c' WHEN 'new' THEN '#5bc0de' WHEN 'stale' THEN '#f0ad4e' WHEN 'outage' THEN '#d9534f' WHEN 'drop' THEN '#d9534f' WHEN 'spike' THEN '#f0ad4e' END
    || '">' || report_status || '</mark></p>' AS status_banner,
    report_status
FROM flagged
ORDER BY schema_name, table_name
