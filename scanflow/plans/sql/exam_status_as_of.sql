-- Each exam's status as known at 2025-12-01 00:00:00.
WITH u AS (SELECT DISTINCT * FROM exam_update
           WHERE event_time <= TIMESTAMP '2025-12-01 00:00:00' AND received_time <= TIMESTAMP '2025-12-01 00:00:00'),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY event_time DESC, update_id DESC) AS rn FROM u) WHERE rn = 1),
e AS (SELECT DISTINCT * FROM imaging_exam)
SELECT e.exam_id, CASE WHEN w.update_id IS NULL THEN e.exam_status ELSE w.exam_status END AS exam_status,
       w.update_id AS last_update_id
FROM e LEFT JOIN w ON e.exam_id = w.exam_id
