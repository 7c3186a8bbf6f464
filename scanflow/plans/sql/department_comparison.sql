-- Mean turnaround and STAT/ROUTINE exam counts for two departments.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order),
d AS (SELECT DISTINCT * FROM department WHERE department_name IN ('Emergency Department CT', 'Outpatient Imaging')),
p AS (SELECT d.department_name, o.priority_, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS w
      FROM e JOIN d ON e.department_id = d.department_id JOIN o ON e.order_id = o.order_id)
SELECT department_name AS department, CASE WHEN count(w) = 0 THEN NULL ELSE sign(sum(w)::DOUBLE) * CAST((200 * abs(sum(w)::HUGEINT) + count(w)) // (2 * count(w)) AS DOUBLE) / 100 END AS avg_total_order_time,
       count(*) FILTER (WHERE priority_ = 'STAT') AS total_stat_exams,
       count(*) FILTER (WHERE priority_ = 'ROUTINE') AS total_routine_exams
FROM p GROUP BY department_name
