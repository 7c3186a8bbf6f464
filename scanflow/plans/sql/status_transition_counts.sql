-- Status-to-status transitions between consecutive updates of each exam.
WITH u AS (SELECT DISTINCT * FROM exam_update),
s AS (SELECT lag(exam_status) OVER (PARTITION BY exam_id ORDER BY event_time, update_id) AS from_status,
             exam_status AS to_status,
             row_number() OVER (PARTITION BY exam_id ORDER BY event_time, update_id) AS rn FROM u)
SELECT from_status, to_status, count(*) AS transitions FROM s WHERE rn > 1 GROUP BY 1, 2
