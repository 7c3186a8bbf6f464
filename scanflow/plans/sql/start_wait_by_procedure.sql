-- Mean order-to-start minutes per performed procedure name, all exam statuses.
WITH e AS (SELECT DISTINCT * FROM imaging_exam),
o AS (SELECT DISTINCT * FROM imaging_order),
pr AS (SELECT DISTINCT * FROM imaging_procedure),
p AS (SELECT pr.proc_name, CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS w
      FROM e JOIN pr ON e.proc_id = pr.proc_id JOIN o ON e.order_id = o.order_id)
SELECT proc_name AS ct_exam, CASE WHEN count(w) = 0 THEN NULL ELSE sign(sum(w)::DOUBLE) * CAST((200 * abs(sum(w)::HUGEINT) + count(w)) // (2 * count(w)) AS DOUBLE) / 100 END AS avg_order_to_scan_time_min FROM p GROUP BY proc_name
