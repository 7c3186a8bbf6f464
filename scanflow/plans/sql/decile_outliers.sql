-- Finished STAT exams waiting longer than the tile-9 threshold.
WITH e AS (SELECT DISTINCT * FROM imaging_exam),
o AS (SELECT DISTINCT * FROM imaging_order),
c AS (
  SELECT e.exam_id, o.priority_, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS to_end
  FROM e JOIN o ON e.order_id = o.order_id
  WHERE o.priority_ = 'STAT' AND e.exam_end_dttm IS NOT NULL AND o.order_time IS NOT NULL),
r AS (SELECT to_end, row_number() OVER (ORDER BY to_end) AS rk, count(*) OVER () AS n FROM c),
th AS (SELECT to_end AS v FROM r WHERE rk = 8 * (n // 10) + least(8, n % 10) + 1)
SELECT c.exam_id, c.priority_ AS priority, c.to_end AS minutes_waited
FROM c JOIN th ON c.to_end > th.v
