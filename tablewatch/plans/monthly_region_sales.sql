-- Monthly sales per region, with the row loaded last for each sale.
WITH newest AS (
    SELECT * FROM sale_events
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, sales DESC NULLS LAST,
        quantity DESC NULLS LAST, event_date DESC NULLS LAST, region DESC NULLS LAST) = 1
), dated AS (
    SELECT *, CAST(try_strptime(regexp_extract(trim(event_date), '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$$', 1), '%Y-%m-%d') AS DATE) AS d
    FROM newest
)
SELECT CAST(date_trunc('month', d) AS TIMESTAMP) AS month_partition, lower(trim(region)) AS region, count(*) AS sale_count,
    sum(sales) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM dated WHERE d BETWEEN DATE '${as_of}' - ${days_lookback} AND DATE '${as_of}'
GROUP BY 1, 2
