-- Each patient's orders grouped into visits split by gaps of more than four hours.
WITH o AS (SELECT DISTINCT * FROM imaging_order WHERE order_time IS NOT NULL),
s AS (SELECT pat_id, order_time,
             CASE WHEN lag(order_time) OVER w IS NULL
                    OR epoch_us(order_time) - epoch_us(lag(order_time) OVER w) > 14400000000 THEN 1 ELSE 0 END AS nv
      FROM o WINDOW w AS (PARTITION BY pat_id ORDER BY order_time)),
g AS (SELECT pat_id, order_time, sum(nv) OVER (PARTITION BY pat_id ORDER BY order_time, nv DESC ROWS UNBOUNDED PRECEDING) AS vid FROM s)
SELECT pat_id, min(order_time) AS visit_start, max(order_time) AS visit_end, count(*) AS orders FROM g GROUP BY pat_id, vid
