-- Median order-to-end minutes per department and week, and the change from the week before.
WITH p AS (SELECT e.department_id, date_trunc('week', e.exam_end_dttm)::DATE AS week_start,
                  trunc(epoch(e.exam_end_dttm - o.order_time) / 60)::BIGINT AS to_end
           FROM (SELECT DISTINCT * FROM imaging_exam) e JOIN (SELECT DISTINCT * FROM imaging_order) o USING (order_id)
           WHERE e.exam_end_dttm IS NOT NULL AND o.order_time IS NOT NULL),
w AS (SELECT department_id, week_start, count(*) AS finished, quantile_disc(to_end, 0.5) AS median_to_end
      FROM p GROUP BY ALL)
SELECT a.department_id, a.week_start, a.finished, a.median_to_end, b.median_to_end AS prev_median,
       a.median_to_end - b.median_to_end AS change
FROM w a LEFT JOIN w b ON a.department_id IS NOT DISTINCT FROM b.department_id AND b.week_start = a.week_start - 7
