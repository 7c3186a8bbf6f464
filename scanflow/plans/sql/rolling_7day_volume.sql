-- Finished exams per department and day, and over the trailing seven days.
WITH d AS (SELECT department_id, CAST(exam_end_dttm AS DATE) AS end_date, count(*) AS day_exams
           FROM (SELECT DISTINCT * FROM imaging_exam WHERE exam_end_dttm IS NOT NULL) GROUP BY 1, 2)
SELECT a.department_id, a.end_date, a.day_exams,
       (SELECT sum(b.day_exams) FROM d b WHERE b.department_id IS NOT DISTINCT FROM a.department_id
          AND b.end_date BETWEEN a.end_date - 6 AND a.end_date)::BIGINT AS rolling_7day
FROM d a
