-- Mean order-to-end, start-to-end and order-to-start minutes per contrast flag of the ordered procedure.
WITH e AS (SELECT DISTINCT * FROM imaging_exam),
o AS (SELECT DISTINCT * FROM imaging_order),
pr AS (SELECT DISTINCT * FROM imaging_procedure),
p AS (SELECT pr.contrast_flag,
             CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS a,
             CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(e.exam_start_dttm)) / 60000000.0) AS BIGINT) AS b,
             CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS c
      FROM e JOIN o ON e.order_id = o.order_id JOIN pr ON o.proc_id = pr.proc_id)
SELECT contrast_flag,
       CASE contrast_flag WHEN 'Y' THEN 'Contrast' WHEN 'N' THEN 'Non-Contrast' END AS procedure_type,
       CASE WHEN count(a) = 0 THEN NULL ELSE sign(sum(a)::DOUBLE) * CAST((200 * abs(sum(a)::HUGEINT) + count(a)) // (2 * count(a)) AS DOUBLE) / 100 END AS avg_minutes_order_to_complete,
       CASE WHEN count(b) = 0 THEN NULL ELSE sign(sum(b)::DOUBLE) * CAST((200 * abs(sum(b)::HUGEINT) + count(b)) // (2 * count(b)) AS DOUBLE) / 100 END AS avg_minutes_start_to_complete,
       CASE WHEN count(c) = 0 THEN NULL ELSE sign(sum(c)::DOUBLE) * CAST((200 * abs(sum(c)::HUGEINT) + count(c)) // (2 * count(c)) AS DOUBLE) / 100 END AS avg_minutes_order_to_start
FROM p GROUP BY contrast_flag
