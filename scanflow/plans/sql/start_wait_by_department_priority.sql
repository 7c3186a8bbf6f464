-- Mean order-to-start minutes per department name and priority, all exam statuses.
WITH e AS (SELECT DISTINCT * FROM imaging_exam),
o AS (SELECT DISTINCT * FROM imaging_order),
d AS (SELECT DISTINCT * FROM department),
p AS (
  SELECT d.department_name AS department, o.priority_ AS priority,
         CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS w
  FROM e JOIN o ON e.order_id = o.order_id JOIN d ON e.department_id = d.department_id)
SELECT department, priority, CASE WHEN count(w) = 0 THEN NULL ELSE sign(sum(w)::DOUBLE) * CAST((200 * abs(sum(w)::HUGEINT) + count(w)) // (2 * count(w)) AS DOUBLE) / 100 END AS avg_min_order_to_start_scan
FROM p GROUP BY department, priority
