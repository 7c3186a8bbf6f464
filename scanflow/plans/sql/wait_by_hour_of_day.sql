-- Mean order-to-start minutes by hour of order and priority.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order)
SELECT CAST(hour(o.order_time) AS INTEGER) AS hour, o.priority_ AS priority, count(*) AS exams,
       CASE WHEN count(CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT)) = 0 THEN NULL ELSE sign(sum(CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT))::DOUBLE) * CAST((200 * abs(sum(CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT))::HUGEINT) + count(CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT))) // (2 * count(CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT))) AS DOUBLE) / 100 END AS avg_to_start
FROM e JOIN o ON e.order_id = o.order_id WHERE o.order_time IS NOT NULL
GROUP BY 1, 2
