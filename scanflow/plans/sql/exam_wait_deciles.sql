-- Tile 1..10 of every finished STAT exam by order-to-end wait.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order),
c AS (SELECT e.exam_id, e.order_id, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS w
      FROM e JOIN o ON e.order_id = o.order_id
      WHERE o.priority_ = 'STAT' AND e.exam_end_dttm IS NOT NULL AND o.order_time IS NOT NULL)
SELECT exam_id, order_id, w AS minutes_waited,
       CAST(ntile(10) OVER (ORDER BY w, exam_id, order_id) AS INTEGER) AS tile
FROM c
