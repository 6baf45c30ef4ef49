-- Each sale's values after each load day, where they differ from those of the day before.
WITH days AS (
    SELECT sale_id, CAST(loaded_at AS DATE) AS load_date, event_date, region, sales, quantity FROM sale_events
    QUALIFY row_number() OVER (PARTITION BY sale_id, CAST(loaded_at AS DATE) ORDER BY loaded_at DESC, sales DESC NULLS LAST,
        quantity DESC NULLS LAST, event_date DESC NULLS LAST, region DESC NULLS LAST) = 1
), pairs AS (
    SELECT *, row_number() OVER w AS n, lag(event_date) OVER w AS previous_event_date, lag(region) OVER w AS previous_region,
        lag(sales) OVER w AS previous_sales, lag(quantity) OVER w AS previous_quantity
    FROM days WINDOW w AS (PARTITION BY sale_id ORDER BY load_date)
)
SELECT sale_id, load_date, CASE WHEN n = 1 THEN 'added' ELSE 'corrected' END AS change, event_date, region, sales, quantity,
    previous_event_date, previous_region, previous_sales, previous_quantity
FROM pairs
WHERE n = 1 OR event_date IS DISTINCT FROM previous_event_date OR region IS DISTINCT FROM previous_region
    OR sales IS DISTINCT FROM previous_sales OR quantity IS DISTINCT FROM previous_quantity
