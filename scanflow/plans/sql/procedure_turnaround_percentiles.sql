-- Nearest-rank median and 90th percentile of order-to-end minutes per ordered procedure.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order),
c AS (SELECT o.proc_id, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS w
      FROM e JOIN o ON e.order_id = o.order_id WHERE e.exam_end_dttm IS NOT NULL AND o.order_time IS NOT NULL),
r AS (SELECT proc_id, w, row_number() OVER (PARTITION BY proc_id ORDER BY w) AS rk,
             count(*) OVER (PARTITION BY proc_id) AS n FROM c)
SELECT proc_id, max(n) AS finished,
       max(w) FILTER (WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(w) FILTER (WHERE rk = CAST(ceil(0.9 * n) AS BIGINT)) AS p90
FROM r GROUP BY proc_id
