-- Orders, exams, procedures and first and last order time per patient.
WITH o AS (SELECT DISTINCT * FROM imaging_order),
x AS (SELECT DISTINCT po.pat_id, e.exam_id FROM (SELECT DISTINCT pat_id, order_id FROM o) po
      JOIN imaging_exam e ON e.order_id = po.order_id),
g AS (SELECT pat_id, count(DISTINCT order_id) AS orders, count(DISTINCT proc_id) AS procedures,
             min(order_time) AS first_order_time, max(order_time) AS last_order_time FROM o GROUP BY pat_id)
SELECT g.pat_id, g.orders,
       (SELECT count(*) FROM x WHERE x.pat_id IS NOT DISTINCT FROM g.pat_id) AS exams,
       g.procedures, g.first_order_time, g.last_order_time
FROM g
