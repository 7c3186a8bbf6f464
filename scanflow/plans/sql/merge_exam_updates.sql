-- The exam table with the latest update per exam applied.
WITH u AS (SELECT DISTINCT * FROM exam_update),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY event_time DESC, update_id DESC) AS rn FROM u) WHERE rn = 1),
e AS (SELECT DISTINCT * FROM imaging_exam)
SELECT e.exam_id, e.order_id, e.proc_id, e.department_id,
       CASE WHEN w.update_id IS NULL THEN e.exam_start_dttm ELSE w.exam_start_dttm END AS exam_start_dttm,
       CASE WHEN w.update_id IS NULL THEN e.exam_end_dttm ELSE w.exam_end_dttm END AS exam_end_dttm,
       CASE WHEN w.update_id IS NULL THEN e.exam_status ELSE w.exam_status END AS exam_status,
       w.update_id AS last_update_id
FROM e LEFT JOIN w ON e.exam_id = w.exam_id
