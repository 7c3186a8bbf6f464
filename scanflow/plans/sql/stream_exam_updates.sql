-- Latest update per exam id of the feed, known to the exam table or not.
WITH u AS (SELECT DISTINCT * FROM exam_update)
SELECT exam_id, update_id, exam_status, exam_start_dttm, exam_end_dttm, event_time
FROM (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY event_time DESC, update_id DESC) AS rn FROM u)
WHERE rn = 1
