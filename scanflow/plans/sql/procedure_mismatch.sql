-- Exams per ordered and performed procedure pair where the two differ.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order)
SELECT o.proc_id AS ordered_proc_id, e.proc_id AS performed_proc_id, count(*) AS exams
FROM e JOIN o ON e.order_id = o.order_id WHERE o.proc_id <> e.proc_id GROUP BY 1, 2
