-- The three workflow durations per exam and order pair.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order)
SELECT e.exam_id, e.order_id, CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS to_start,
       CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(e.exam_start_dttm)) / 60000000.0) AS BIGINT) AS scan, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS to_end
FROM e JOIN o ON e.order_id = o.order_id
