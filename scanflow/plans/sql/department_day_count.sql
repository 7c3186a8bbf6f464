-- Exams of Emergency Department CT that ended on 2025-11-29.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), d AS (SELECT DISTINCT * FROM department)
SELECT d.department_name AS department, CAST(e.exam_end_dttm AS DATE) AS exam_date, count(*) AS total_ct_exams
FROM e JOIN d ON e.department_id = d.department_id
WHERE d.department_name = 'Emergency Department CT' AND CAST(e.exam_end_dttm AS DATE) = DATE '2025-11-29'
GROUP BY 1, 2
