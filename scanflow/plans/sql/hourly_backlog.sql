-- Exams ordered but not yet started at each whole hour, per department.
WITH e AS (SELECT DISTINCT * FROM imaging_exam WHERE exam_start_dttm IS NOT NULL),
o AS (SELECT DISTINCT * FROM imaging_order WHERE order_time IS NOT NULL),
p AS (SELECT e.department_id, o.order_time AS a, e.exam_start_dttm AS b, coalesce(o.priority_ = 'STAT', false) AS st
      FROM e JOIN o ON e.order_id = o.order_id),
h AS (SELECT department_id, st,
             unnest(generate_series(CASE WHEN date_trunc('hour', a) = a THEN a ELSE date_trunc('hour', a) + INTERVAL 1 HOUR END,
                                    b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
      FROM p)
SELECT department_id, hour_start, count(*) AS waiting, count(*) FILTER (WHERE st) AS stat_waiting FROM h GROUP BY 1, 2
