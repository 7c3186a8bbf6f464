-- Null count of each of the eleven required non-key columns.
SELECT 'patient' AS table_name, 'pat_mrn_id' AS column_name, count(*) FILTER (WHERE pat_mrn_id IS NULL) AS null_count FROM patient
UNION ALL SELECT 'patient', 'pat_name', count(*) FILTER (WHERE pat_name IS NULL) FROM patient
UNION ALL SELECT 'department', 'department_name', count(*) FILTER (WHERE department_name IS NULL) FROM department
UNION ALL SELECT 'imaging_procedure', 'proc_name', count(*) FILTER (WHERE proc_name IS NULL) FROM imaging_procedure
UNION ALL SELECT 'imaging_procedure', 'modality', count(*) FILTER (WHERE modality IS NULL) FROM imaging_procedure
UNION ALL SELECT 'imaging_order', 'pat_id', count(*) FILTER (WHERE pat_id IS NULL) FROM imaging_order
UNION ALL SELECT 'imaging_order', 'proc_id', count(*) FILTER (WHERE proc_id IS NULL) FROM imaging_order
UNION ALL SELECT 'imaging_order', 'order_time', count(*) FILTER (WHERE order_time IS NULL) FROM imaging_order
UNION ALL SELECT 'imaging_exam', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM imaging_exam
UNION ALL SELECT 'imaging_exam', 'proc_id', count(*) FILTER (WHERE proc_id IS NULL) FROM imaging_exam
UNION ALL SELECT 'imaging_exam', 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM imaging_exam
