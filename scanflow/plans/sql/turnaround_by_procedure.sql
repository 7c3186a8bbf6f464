-- Mean order-to-end minutes per ordered procedure name.
WITH e AS (SELECT DISTINCT * FROM imaging_exam),
o AS (SELECT DISTINCT * FROM imaging_order),
pr AS (SELECT DISTINCT * FROM imaging_procedure),
p AS (SELECT pr.proc_name, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS w
      FROM e JOIN o ON e.order_id = o.order_id JOIN pr ON o.proc_id = pr.proc_id)
SELECT proc_name AS procedure_name, CASE WHEN count(w) = 0 THEN NULL ELSE sign(sum(w)::DOUBLE) * CAST((200 * abs(sum(w)::HUGEINT) + count(w)) // (2 * count(w)) AS DOUBLE) / 100 END AS avg_min_delayed FROM p GROUP BY proc_name
