-- Child rows whose non-null reference names no parent row.
SELECT 'imaging_order' AS table_name, 'pat_id' AS column_name, CAST(c.order_id AS BIGINT) AS key_value, CAST(c.pat_id AS BIGINT) AS missing_value
FROM imaging_order c WHERE c.pat_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.pat_id = c.pat_id)
UNION ALL SELECT 'imaging_order', 'proc_id', CAST(c.order_id AS BIGINT), CAST(c.proc_id AS BIGINT)
FROM imaging_order c WHERE c.proc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM imaging_procedure p WHERE p.proc_id = c.proc_id)
UNION ALL SELECT 'imaging_exam', 'order_id', CAST(c.exam_id AS BIGINT), CAST(c.order_id AS BIGINT)
FROM imaging_exam c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM imaging_order p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'imaging_exam', 'proc_id', CAST(c.exam_id AS BIGINT), CAST(c.proc_id AS BIGINT)
FROM imaging_exam c WHERE c.proc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM imaging_procedure p WHERE p.proc_id = c.proc_id)
UNION ALL SELECT 'imaging_exam', 'department_id', CAST(c.exam_id AS BIGINT), CAST(c.department_id AS BIGINT)
FROM imaging_exam c WHERE c.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM department p WHERE p.department_id = c.department_id)
