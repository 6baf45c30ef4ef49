-- Sales rows whose event date cannot be read, unchanged.
SELECT *
FROM sale_events
WHERE try_strptime(regexp_extract(trim(event_date), '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$$', 1), '%Y-%m-%d') IS NULL
