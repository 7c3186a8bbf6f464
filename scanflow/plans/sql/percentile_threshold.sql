-- Nearest-rank 90th percentile of order-to-end minutes of finished STAT exams.
WITH e AS (SELECT DISTINCT * FROM imaging_exam),
o AS (SELECT DISTINCT * FROM imaging_order),
c AS (
  SELECT e.exam_id, o.priority_, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS to_end
  FROM e JOIN o ON e.order_id = o.order_id
  WHERE o.priority_ = 'STAT' AND e.exam_end_dttm IS NOT NULL AND o.order_time IS NOT NULL),
r AS (SELECT to_end, row_number() OVER (ORDER BY to_end) AS rk, count(*) OVER () AS n FROM c)
SELECT to_end AS percentile_wait_min FROM r WHERE rk = CAST(ceil(0.9 * n) AS BIGINT)
