-- Per ordered procedure, orders and the shares examined and finished.
WITH o AS (SELECT DISTINCT order_id, proc_id FROM imaging_order),
g AS (SELECT o.proc_id, count(*) AS orders,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM imaging_exam x WHERE x.order_id = o.order_id)) AS examined,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM imaging_exam x WHERE x.order_id = o.order_id AND x.exam_end_dttm IS NOT NULL)) AS finished
      FROM o GROUP BY o.proc_id)
SELECT proc_id, orders, examined, finished, CASE WHEN orders = 0 THEN NULL ELSE CAST((200000 * examined + orders) // (2 * orders) AS DOUBLE) / 100000 END AS examined_rate,
       CASE WHEN orders = 0 THEN NULL ELSE CAST((200000 * finished + orders) // (2 * orders) AS DOUBLE) / 100000 END AS finished_rate FROM g
