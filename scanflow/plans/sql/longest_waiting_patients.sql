-- The ten patient names with the longest order-to-start waits, any exam status.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order),
pt AS (SELECT DISTINCT * FROM patient)
SELECT pt.pat_name AS patient, max(CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT)) AS wait_time_min
FROM e JOIN o ON e.order_id = o.order_id JOIN pt ON o.pat_id = pt.pat_id
GROUP BY pt.pat_name
ORDER BY wait_time_min DESC NULLS LAST, patient ASC NULLS LAST LIMIT 10
