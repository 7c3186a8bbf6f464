-- Exams whose stored status differs from their latest update, received a day or more before the feed's end.
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY event_time DESC, update_id DESC) AS rn
                          FROM (SELECT DISTINCT * FROM exam_update)) WHERE rn = 1)
SELECT DISTINCT e.exam_id, e.exam_status AS stored_status, w.update_id, w.exam_status AS feed_status, w.source_system,
       w.received_time
FROM imaging_exam e JOIN w ON e.exam_id = w.exam_id
WHERE e.exam_status IS DISTINCT FROM w.exam_status
  AND w.received_time <= (SELECT max(received_time) FROM exam_update) - INTERVAL 24 HOUR
