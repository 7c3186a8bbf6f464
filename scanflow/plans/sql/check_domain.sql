-- Rows whose contrast flag or priority is outside its code list (exact comparison, null passes).
SELECT 'imaging_procedure' AS table_name, 'contrast_flag' AS column_name, CAST(proc_id AS BIGINT) AS key_value, contrast_flag AS value
FROM imaging_procedure WHERE contrast_flag IS NOT NULL AND contrast_flag NOT IN ('Y', 'N')
UNION ALL
SELECT 'imaging_order', 'priority_', CAST(order_id AS BIGINT), priority_
FROM imaging_order WHERE priority_ IS NOT NULL AND priority_ NOT IN ('STAT', 'ROUTINE', 'ASAP')
