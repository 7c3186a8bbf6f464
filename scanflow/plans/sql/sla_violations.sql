-- Exams of any priority ending 2025-11-21..25 with order-to-end above 60 minutes.
WITH e AS (SELECT DISTINCT * FROM imaging_exam),
o AS (SELECT DISTINCT * FROM imaging_order),
pr AS (SELECT DISTINCT * FROM imaging_procedure)
SELECT pr.proc_name AS ct_exam, e.exam_id, CAST(e.exam_end_dttm AS DATE) AS ct_exam_date,
       CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS total_time
FROM e JOIN o ON e.order_id = o.order_id JOIN pr ON o.proc_id = pr.proc_id
WHERE CAST(e.exam_end_dttm AS DATE) BETWEEN DATE '2025-11-21' AND DATE '2025-11-25'
  AND CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) > 60
