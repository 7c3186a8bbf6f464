-- Distinct orders by ISO weekday and hour of order time.
SELECT CAST(isodow(order_time) AS INTEGER) AS weekday, CAST(hour(order_time) AS INTEGER) AS hour,
       count(*) AS orders, count(*) FILTER (WHERE priority_ = 'STAT') AS stat_orders
FROM (SELECT DISTINCT * FROM imaging_order WHERE order_time IS NOT NULL)
GROUP BY 1, 2
