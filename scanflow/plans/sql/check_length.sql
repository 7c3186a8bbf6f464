-- Strings longer than their declared column length, in characters.
SELECT 'patient' AS table_name, 'pat_mrn_id' AS column_name, CAST(pat_id AS BIGINT) AS key_value, CAST(length(pat_mrn_id) AS INTEGER) AS length FROM patient WHERE length(pat_mrn_id) > 20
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
SELECT 'imaging_exam' AS table_name, 'exam_status' AS column_name, CAST(exam_id AS BIGINT) AS key_value, CAST(length(exam_status) AS INTEGER) AS length FROM imaging_exam WHERE length(exam_status) > 20
