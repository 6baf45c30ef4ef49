-- Coverage of the whole sales source by readable event date.
WITH dated AS (
    SELECT CAST(try_strptime(regexp_extract(trim(event_date), '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$$', 1), '%Y-%m-%d') AS DATE) AS d
    FROM sale_events
)
SELECT min(d) AS earliest_date, max(d) AS latest_date, count(*) AS total_records,
    count(d) AS dated_records, count(*) - count(d) AS undated_records
FROM dated
