-- First date, last date and row count of the lookback extract.
WITH dated AS (
    SELECT CAST(try_strptime(regexp_extract(trim(event_date), '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$$', 1), '%Y-%m-%d') AS DATE) AS d
    FROM sale_events
)
SELECT min(d) AS earliest_date, max(d) AS latest_date, count(*) AS total_records
FROM dated
WHERE d BETWEEN DATE '${as_of}' - ${days_lookback} AND DATE '${as_of}'
