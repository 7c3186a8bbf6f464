-- Distinct orders that no exam row refers to.
SELECT order_id, pat_id, proc_id, order_time, priority_
FROM (SELECT DISTINCT * FROM imaging_order) o
WHERE NOT EXISTS (SELECT 1 FROM imaging_exam e WHERE e.order_id = o.order_id)
