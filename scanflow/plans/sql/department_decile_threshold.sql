-- Tile-9 threshold of finished STAT exams per department, with cohort size and outliers.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order),
c AS (SELECT e.department_id, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS w
      FROM e JOIN o ON e.order_id = o.order_id
      WHERE o.priority_ = 'STAT' AND e.exam_end_dttm IS NOT NULL AND o.order_time IS NOT NULL),
r AS (SELECT department_id, w, row_number() OVER (PARTITION BY department_id ORDER BY w) AS rk,
             count(*) OVER (PARTITION BY department_id) AS n FROM c),
th AS (SELECT department_id, n, w AS threshold FROM r WHERE rk = 8 * (n // 10) + least(8, n % 10) + 1)
SELECT th.department_id, th.n AS cohort_size, th.threshold,
       (SELECT count(*) FROM c WHERE c.department_id IS NOT DISTINCT FROM th.department_id AND c.w > th.threshold) AS outliers
FROM th
