-- Longest order-to-end minutes per performed procedure name among finished exams.
WITH e AS (SELECT DISTINCT * FROM imaging_exam),
o AS (SELECT DISTINCT * FROM imaging_order),
pr AS (SELECT DISTINCT * FROM imaging_procedure)
SELECT pr.proc_name AS ct_exam_name, max(CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT)) AS max_wait_time_minutes
FROM e JOIN pr ON e.proc_id = pr.proc_id JOIN o ON e.order_id = o.order_id
WHERE e.exam_end_dttm IS NOT NULL
GROUP BY pr.proc_name
