-- Rows, distinct rows, nulls and null rate per column of the six imaging tables.
WITH s AS (
SELECT 'patient' AS table_name, 'pat_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS distinct_rows, count(*) FILTER (WHERE pat_id IS NULL) AS nulls FROM patient
UNION ALL SELECT 'patient' AS table_name, 'pat_mrn_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS distinct_rows, count(*) FILTER (WHERE pat_mrn_id IS NULL) AS nulls FROM patient
UNION ALL SELECT 'patient' AS table_name, 'pat_name' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS distinct_rows, count(*) FILTER (WHERE pat_name IS NULL) AS nulls FROM patient
UNION ALL SELECT 'patient' AS table_name, 'dob' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS distinct_rows, count(*) FILTER (WHERE dob IS NULL) AS nulls FROM patient
UNION ALL SELECT 'patient' AS table_name, 'sex' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS distinct_rows, count(*) FILTER (WHERE sex IS NULL) AS nulls FROM patient
UNION ALL SELECT 'department' AS table_name, 'department_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM department)) AS distinct_rows, count(*) FILTER (WHERE department_id IS NULL) AS nulls FROM department
UNION ALL SELECT 'department' AS table_name, 'department_name' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM department)) AS distinct_rows, count(*) FILTER (WHERE department_name IS NULL) AS nulls FROM department
UNION ALL SELECT 'imaging_procedure' AS table_name, 'proc_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_procedure)) AS distinct_rows, count(*) FILTER (WHERE proc_id IS NULL) AS nulls FROM imaging_procedure
UNION ALL SELECT 'imaging_procedure' AS table_name, 'proc_name' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_procedure)) AS distinct_rows, count(*) FILTER (WHERE proc_name IS NULL) AS nulls FROM imaging_procedure
UNION ALL SELECT 'imaging_procedure' AS table_name, 'modality' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_procedure)) AS distinct_rows, count(*) FILTER (WHERE modality IS NULL) AS nulls FROM imaging_procedure
UNION ALL SELECT 'imaging_procedure' AS table_name, 'contrast_flag' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_procedure)) AS distinct_rows, count(*) FILTER (WHERE contrast_flag IS NULL) AS nulls FROM imaging_procedure
UNION ALL SELECT 'imaging_order' AS table_name, 'order_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_order)) AS distinct_rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM imaging_order
UNION ALL SELECT 'imaging_order' AS table_name, 'pat_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_order)) AS distinct_rows, count(*) FILTER (WHERE pat_id IS NULL) AS nulls FROM imaging_order
UNION ALL SELECT 'imaging_order' AS table_name, 'proc_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_order)) AS distinct_rows, count(*) FILTER (WHERE proc_id IS NULL) AS nulls FROM imaging_order
UNION ALL SELECT 'imaging_order' AS table_name, 'order_time' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_order)) AS distinct_rows, count(*) FILTER (WHERE order_time IS NULL) AS nulls FROM imaging_order
UNION ALL SELECT 'imaging_order' AS table_name, 'priority_' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_order)) AS distinct_rows, count(*) FILTER (WHERE priority_ IS NULL) AS nulls FROM imaging_order
UNION ALL SELECT 'imaging_exam' AS table_name, 'exam_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_exam)) AS distinct_rows, count(*) FILTER (WHERE exam_id IS NULL) AS nulls FROM imaging_exam
UNION ALL SELECT 'imaging_exam' AS table_name, 'order_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_exam)) AS distinct_rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM imaging_exam
UNION ALL SELECT 'imaging_exam' AS table_name, 'proc_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_exam)) AS distinct_rows, count(*) FILTER (WHERE proc_id IS NULL) AS nulls FROM imaging_exam
UNION ALL SELECT 'imaging_exam' AS table_name, 'department_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_exam)) AS distinct_rows, count(*) FILTER (WHERE department_id IS NULL) AS nulls FROM imaging_exam
UNION ALL SELECT 'imaging_exam' AS table_name, 'exam_start_dttm' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_exam)) AS distinct_rows, count(*) FILTER (WHERE exam_start_dttm IS NULL) AS nulls FROM imaging_exam
UNION ALL SELECT 'imaging_exam' AS table_name, 'exam_end_dttm' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_exam)) AS distinct_rows, count(*) FILTER (WHERE exam_end_dttm IS NULL) AS nulls FROM imaging_exam
UNION ALL SELECT 'imaging_exam' AS table_name, 'exam_status' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM imaging_exam)) AS distinct_rows, count(*) FILTER (WHERE exam_status IS NULL) AS nulls FROM imaging_exam
UNION ALL SELECT 'exam_update' AS table_name, 'update_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_update)) AS distinct_rows, count(*) FILTER (WHERE update_id IS NULL) AS nulls FROM exam_update
UNION ALL SELECT 'exam_update' AS table_name, 'exam_id' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_update)) AS distinct_rows, count(*) FILTER (WHERE exam_id IS NULL) AS nulls FROM exam_update
UNION ALL SELECT 'exam_update' AS table_name, 'exam_status' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_update)) AS distinct_rows, count(*) FILTER (WHERE exam_status IS NULL) AS nulls FROM exam_update
UNION ALL SELECT 'exam_update' AS table_name, 'exam_start_dttm' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_update)) AS distinct_rows, count(*) FILTER (WHERE exam_start_dttm IS NULL) AS nulls FROM exam_update
UNION ALL SELECT 'exam_update' AS table_name, 'exam_end_dttm' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_update)) AS distinct_rows, count(*) FILTER (WHERE exam_end_dttm IS NULL) AS nulls FROM exam_update
UNION ALL SELECT 'exam_update' AS table_name, 'event_time' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_update)) AS distinct_rows, count(*) FILTER (WHERE event_time IS NULL) AS nulls FROM exam_update
UNION ALL SELECT 'exam_update' AS table_name, 'received_time' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_update)) AS distinct_rows, count(*) FILTER (WHERE received_time IS NULL) AS nulls FROM exam_update
UNION ALL SELECT 'exam_update' AS table_name, 'source_system' AS column_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_update)) AS distinct_rows, count(*) FILTER (WHERE source_system IS NULL) AS nulls FROM exam_update)
SELECT table_name, column_name, rows, distinct_rows, nulls,
       CASE WHEN rows = 0 THEN NULL ELSE CAST((200000 * nulls + rows) // (2 * rows) AS DOUBLE) / 100000 END AS null_rate
FROM s
