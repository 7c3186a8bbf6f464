-- Exams whose times contradict the workflow, one row per exam and anomaly.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order)
SELECT e.exam_id, 'start_before_order' AS anomaly FROM e JOIN o ON e.order_id = o.order_id
WHERE e.exam_start_dttm < o.order_time
UNION ALL SELECT exam_id, 'end_before_start' FROM e WHERE exam_end_dttm < exam_start_dttm
UNION ALL SELECT exam_id, 'end_without_start' FROM e WHERE exam_end_dttm IS NOT NULL AND exam_start_dttm IS NULL
UNION ALL SELECT exam_id, 'completed_without_end' FROM e WHERE exam_status = 'COMPLETED' AND exam_end_dttm IS NULL
