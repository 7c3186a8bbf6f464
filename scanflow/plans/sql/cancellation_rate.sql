-- Share of each department's exams that were cancelled.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), d AS (SELECT DISTINCT * FROM department),
p AS (SELECT d.department_name, e.exam_status FROM e JOIN d ON e.department_id = d.department_id)
SELECT department_name AS department,
       CAST((200000 * count(*) FILTER (WHERE exam_status = 'CANCELLED') + count(*)) // (2 * count(*)) AS DOUBLE) / 100000 AS cancel_rate
FROM p GROUP BY department_name
