-- Trend rows with an escaped HTML status banner and the status text last.
WITH report AS (
    WITH scoped AS (
        SELECT * FROM count_history WHERE count_date <= DATE '${report_day}'
    ), trailed AS (
        SELECT *,
            round((avg(record_count) OVER (
                PARTITION BY schema_name, table_name
                ORDER BY count_date, record_count, condition_date
                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS trail
        FROM scoped
    ), stats AS (
        SELECT *,
            max(trail) OVER (PARTITION BY schema_name, table_name) AS peak,
            min(count_date) OVER (PARTITION BY schema_name, table_name) AS first_date
        FROM trailed
    )
    SELECT schema_name, table_name, record_count,
        peak AS latest_7_day_avg,
        CASE WHEN peak IS NULL OR peak = 0 THEN NULL
             ELSE round((record_count / peak * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS percent_of_average,
        CAST(DATE '${as_of}' - first_date AS INTEGER) AS days_since_last_count,
        condition_date
    FROM stats
    WHERE count_date = DATE '${report_day}'
)
SELECT report.*,
    '<p class="table-status" role="status"><mark style="color:' || replace(replace(replace(replace(replace(${colour}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
    || ';background:none;border:1px dashed ' || replace(replace(replace(replace(replace(${border}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
    || '">' || replace(replace(replace(replace(replace(${text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') || '</mark></p>' AS status_banner,
    ${text} AS report_status
FROM report
ORDER BY schema_name, table_name
