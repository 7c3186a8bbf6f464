-- Violation counts per table and rule, zero counts included.
WITH pk AS (SELECT 'patient' AS table_name, CAST(pat_id AS BIGINT) AS key_value, count(*) AS row_count FROM patient GROUP BY pat_id HAVING count(*) > 1 OR pat_id IS NULL
UNION ALL SELECT 'department', CAST(department_id AS BIGINT), count(*) FROM department GROUP BY department_id HAVING count(*) > 1 OR department_id IS NULL
UNION ALL SELECT 'imaging_procedure', CAST(proc_id AS BIGINT), count(*) FROM imaging_procedure GROUP BY proc_id HAVING count(*) > 1 OR proc_id IS NULL
UNION ALL SELECT 'imaging_order', CAST(order_id AS BIGINT), count(*) FROM imaging_order GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'imaging_exam', CAST(exam_id AS BIGINT), count(*) FROM imaging_exam GROUP BY exam_id HAVING count(*) > 1 OR exam_id IS NULL),
nn AS (SELECT 'patient' AS table_name, 'pat_mrn_id' AS column_name, count(*) FILTER (WHERE pat_mrn_id IS NULL) AS null_count FROM patient
UNION ALL SELECT 'patient', 'pat_name', count(*) FILTER (WHERE pat_name IS NULL) FROM patient
UNION ALL SELECT 'department', 'department_name', count(*) FILTER (WHERE department_name IS NULL) FROM department
UNION ALL SELECT 'imaging_procedure', 'proc_name', count(*) FILTER (WHERE proc_name IS NULL) FROM imaging_procedure
UNION ALL SELECT 'imaging_procedure', 'modality', count(*) FILTER (WHERE modality IS NULL) FROM imaging_procedure
UNION ALL SELECT 'imaging_order', 'pat_id', count(*) FILTER (WHERE pat_id IS NULL) FROM imaging_order
UNION ALL SELECT 'imaging_order', 'proc_id', count(*) FILTER (WHERE proc_id IS NULL) FROM imaging_order
UNION ALL SELECT 'imaging_order', 'order_time', count(*) FILTER (WHERE order_time IS NULL) FROM imaging_order
UNION ALL SELECT 'imaging_exam', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM imaging_exam
UNION ALL SELECT 'imaging_exam', 'proc_id', count(*) FILTER (WHERE proc_id IS NULL) FROM imaging_exam
UNION ALL SELECT 'imaging_exam', 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM imaging_exam),
dm AS (SELECT 'imaging_procedure' AS table_name, 'contrast_flag' AS column_name, CAST(proc_id AS BIGINT) AS key_value, contrast_flag AS value
FROM imaging_procedure WHERE contrast_flag IS NOT NULL AND contrast_flag NOT IN ('Y', 'N')
UNION ALL
SELECT 'imaging_order', 'priority_', CAST(order_id AS BIGINT), priority_
FROM imaging_order WHERE priority_ IS NOT NULL AND priority_ NOT IN ('STAT', 'ROUTINE', 'ASAP')),
fk AS (SELECT 'imaging_order' AS table_name, 'pat_id' AS column_name, CAST(c.order_id AS BIGINT) AS key_value, CAST(c.pat_id AS BIGINT) AS missing_value
FROM imaging_order c WHERE c.pat_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.pat_id = c.pat_id)
UNION ALL SELECT 'imaging_order', 'proc_id', CAST(c.order_id AS BIGINT), CAST(c.proc_id AS BIGINT)
FROM imaging_order c WHERE c.proc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM imaging_procedure p WHERE p.proc_id = c.proc_id)
UNION ALL SELECT 'imaging_exam', 'order_id', CAST(c.exam_id AS BIGINT), CAST(c.order_id AS BIGINT)
FROM imaging_exam c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM imaging_order p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'imaging_exam', 'proc_id', CAST(c.exam_id AS BIGINT), CAST(c.proc_id AS BIGINT)
FROM imaging_exam c WHERE c.proc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM imaging_procedure p WHERE p.proc_id = c.proc_id)
UNION ALL SELECT 'imaging_exam', 'department_id', CAST(c.exam_id AS BIGINT), CAST(c.department_id AS BIGINT)
FROM imaging_exam c WHERE c.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM department p WHERE p.department_id = c.department_id)),
ln AS (SELECT 'patient' AS table_name, 'pat_mrn_id' AS column_name, CAST(pat_id AS BIGINT) AS key_value, CAST(length(pat_mrn_id) AS INTEGER) AS length FROM patient WHERE length(pat_mrn_id) > 20
UNION ALL
SELECT 'patient' AS table_name, 'pat_name' AS column_name, CAST(pat_id AS BIGINT) AS key_value, CAST(length(pat_name) AS INTEGER) AS length FROM patient WHERE length(pat_name) > 100
UNION ALL
SELECT 'patient' AS table_name, 'sex' AS column_name, CAST(pat_id AS BIGINT) AS key_value, CAST(length(sex) AS INTEGER) AS length FROM patient WHERE length(sex) > 1
UNION ALL
SELECT 'department' AS table_name, 'department_name' AS column_name, CAST(department_id AS BIGINT) AS key_value, CAST(length(department_name) AS INTEGER) AS length FROM department WHERE length(department_name) > 100
UNION ALL
SELECT 'imaging_procedure' AS table_name, 'proc_name' AS column_name, CAST(proc_id AS BIGINT) AS key_value, CAST(length(proc_name) AS INTEGER) AS length FROM imaging_procedure WHERE length(proc_name) > 150
UNION ALL
SELECT 'imaging_procedure' AS table_name, 'modality' AS column_name, CAST(proc_id AS BIGINT) AS key_value, CAST(length(modality) AS INTEGER) AS length FROM imaging_procedure WHERE length(modality) > 10
UNION ALL
SELECT 'imaging_procedure' AS table_name, 'contrast_flag' AS column_name, CAST(proc_id AS BIGINT) AS key_value, CAST(length(contrast_flag) AS INTEGER) AS length FROM imaging_procedure WHERE length(contrast_flag) > 1
UNION ALL
SELECT 'imaging_order' AS table_name, 'priority_' AS column_name, CAST(order_id AS BIGINT) AS key_value, CAST(length(priority_) AS INTEGER) AS length FROM imaging_order WHERE length(priority_) > 10
UNION ALL
SELECT 'imaging_exam' AS table_name, 'exam_status' AS column_name, CAST(exam_id AS BIGINT) AS key_value, CAST(length(exam_status) AS INTEGER) AS length FROM imaging_exam WHERE length(exam_status) > 20),
rules(table_name, rule) AS (VALUES
  ('patient', 'primary_key'), ('department', 'primary_key'), ('imaging_procedure', 'primary_key'),
  ('imaging_order', 'primary_key'), ('imaging_exam', 'primary_key'),
  ('patient', 'not_null'), ('department', 'not_null'), ('imaging_procedure', 'not_null'),
  ('imaging_order', 'not_null'), ('imaging_exam', 'not_null'),
  ('imaging_procedure', 'domain'), ('imaging_order', 'domain'),
  ('imaging_order', 'foreign_key'), ('imaging_exam', 'foreign_key'),
  ('patient', 'length'), ('department', 'length'), ('imaging_procedure', 'length'),
  ('imaging_order', 'length'), ('imaging_exam', 'length')),
counts AS (
  SELECT table_name, 'primary_key' AS rule, sum(row_count) AS v FROM pk GROUP BY 1
  UNION ALL SELECT table_name, 'not_null', sum(null_count) FROM nn GROUP BY 1
  UNION ALL SELECT table_name, 'domain', count(*) FROM dm GROUP BY 1
  UNION ALL SELECT table_name, 'foreign_key', count(*) FROM fk GROUP BY 1
  UNION ALL SELECT table_name, 'length', count(*) FROM ln GROUP BY 1)
SELECT r.table_name, r.rule, CAST(coalesce(c.v, 0) AS BIGINT) AS violations
FROM rules r LEFT JOIN counts c ON r.table_name = c.table_name AND r.rule = c.rule
