-- One wide row per exam and matching order, with department name and the three durations.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order),
d AS (SELECT DISTINCT department_id, department_name FROM department)
SELECT e.exam_id, e.order_id, o.pat_id, o.proc_id AS ordered_proc_id, e.proc_id AS performed_proc_id, e.department_id,
       d.department_name, o.priority_ AS priority, o.order_time, e.exam_start_dttm, e.exam_end_dttm, e.exam_status,
       CAST(trunc((epoch_us(e.exam_start_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS to_start, CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(e.exam_start_dttm)) / 60000000.0) AS BIGINT) AS scan,
       CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS to_end, CAST(e.exam_end_dttm AS DATE) AS end_date
FROM e LEFT JOIN o ON e.order_id = o.order_id LEFT JOIN d ON e.department_id = d.department_id
