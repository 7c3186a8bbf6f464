-- Largest number of exams running at one instant per department and start date.
WITH e AS (SELECT DISTINCT * FROM imaging_exam
           WHERE exam_start_dttm IS NOT NULL AND exam_end_dttm IS NOT NULL AND exam_end_dttm > exam_start_dttm),
days AS (SELECT DISTINCT department_id, CAST(exam_start_dttm AS DATE) AS d FROM e),
inst AS (SELECT DISTINCT department_id, CAST(exam_start_dttm AS DATE) AS d, exam_start_dttm AS t FROM e
         UNION SELECT department_id, d, CAST(d AS TIMESTAMP) FROM days),
cov AS (SELECT i.department_id, i.d, count(x.exam_id) AS c
        FROM inst i LEFT JOIN e x ON x.department_id IS NOT DISTINCT FROM i.department_id
             AND x.exam_start_dttm <= i.t AND x.exam_end_dttm > i.t
        GROUP BY i.department_id, i.d, i.t)
SELECT department_id, d AS start_date, max(c) AS peak_exams FROM cov GROUP BY 1, 2
