-- Share of finished exams above 60 minutes to end, per department and priority.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order), d AS (SELECT DISTINCT * FROM department),
p AS (SELECT d.department_name, o.priority_, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS w
      FROM e JOIN o ON e.order_id = o.order_id JOIN d ON e.department_id = d.department_id),
g AS (SELECT department_name AS department, priority_ AS priority, count(*) AS finished,
             count(*) FILTER (WHERE w > 60) AS breaches FROM p WHERE w IS NOT NULL GROUP BY 1, 2)
SELECT department, priority, finished, breaches, CASE WHEN finished = 0 THEN NULL ELSE CAST((200000 * breaches + finished) // (2 * finished) AS DOUBLE) / 100000 END AS breach_rate FROM g
