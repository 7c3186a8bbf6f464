-- Every state of each exam with the period in which it held.
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exam_id, event_time ORDER BY update_id DESC) AS rn
                          FROM (SELECT DISTINCT * FROM exam_update)) WHERE rn = 1)
SELECT e.exam_id, NULL::BIGINT AS update_id, e.exam_status, e.exam_start_dttm, e.exam_end_dttm,
       NULL::TIMESTAMP AS valid_from, (SELECT min(event_time) FROM u WHERE u.exam_id = e.exam_id) AS valid_to
FROM (SELECT DISTINCT * FROM imaging_exam) e
UNION ALL
SELECT exam_id, update_id, exam_status, exam_start_dttm, exam_end_dttm, event_time,
       lead(event_time) OVER (PARTITION BY exam_id ORDER BY event_time)
FROM u WHERE exam_id IN (SELECT exam_id FROM imaging_exam)
