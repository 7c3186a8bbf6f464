-- One alert per STAT exam whose completed update shows more than 60 minutes from order to end.
WITH u AS (SELECT DISTINCT * FROM exam_update WHERE exam_status = 'COMPLETED' AND exam_end_dttm IS NOT NULL),
se AS (SELECT DISTINCT e.exam_id, o.order_time
       FROM (SELECT DISTINCT exam_id, order_id FROM imaging_exam) e
       JOIN (SELECT DISTINCT order_id, order_time FROM imaging_order WHERE priority_ = 'STAT') o ON e.order_id = o.order_id),
q AS (SELECT u.exam_id, u.update_id, u.received_time,
             CAST(trunc((epoch_us(u.exam_end_dttm) - epoch_us(se.order_time)) / 60000000.0) AS BIGINT) AS to_end
      FROM u JOIN se ON u.exam_id = se.exam_id),
b AS (SELECT * FROM q WHERE to_end > 60)
SELECT exam_id, update_id, to_end
FROM (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY received_time, update_id, to_end) AS rn FROM b)
WHERE rn = 1
