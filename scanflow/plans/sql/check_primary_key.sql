-- Null or repeated primary keys of the five imaging tables, with the rows carrying each.
SELECT 'patient' AS table_name, CAST(pat_id AS BIGINT) AS key_value, count(*) AS row_count FROM patient GROUP BY pat_id HAVING count(*) > 1 OR pat_id IS NULL
UNION ALL SELECT 'department', CAST(department_id AS BIGINT), count(*) FROM department GROUP BY department_id HAVING count(*) > 1 OR department_id IS NULL
UNION ALL SELECT 'imaging_procedure', CAST(proc_id AS BIGINT), count(*) FROM imaging_procedure GROUP BY proc_id HAVING count(*) > 1 OR proc_id IS NULL
UNION ALL SELECT 'imaging_order', CAST(order_id AS BIGINT), count(*) FROM imaging_order GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'imaging_exam', CAST(exam_id AS BIGINT), count(*) FROM imaging_exam GROUP BY exam_id HAVING count(*) > 1 OR exam_id IS NULL
