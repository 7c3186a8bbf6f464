-- Rows read, loaded and rejected per table of a validated load, parents first.
WITH pt AS (SELECT DISTINCT * FROM patient),
pt_ok AS (SELECT * FROM pt WHERE pat_id IS NOT NULL AND (SELECT count(*) FROM pt q WHERE q.pat_id = pt.pat_id) = 1
          AND pat_mrn_id IS NOT NULL AND pat_name IS NOT NULL
          AND length(pat_mrn_id) <= 20 AND length(pat_name) <= 100 AND coalesce(length(sex), 0) <= 1),
dp AS (SELECT DISTINCT * FROM department),
dp_ok AS (SELECT * FROM dp WHERE department_id IS NOT NULL AND (SELECT count(*) FROM dp q WHERE q.department_id = dp.department_id) = 1
          AND department_name IS NOT NULL AND length(department_name) <= 100),
pr AS (SELECT DISTINCT * FROM imaging_procedure),
pr_ok AS (SELECT * FROM pr WHERE proc_id IS NOT NULL AND (SELECT count(*) FROM pr q WHERE q.proc_id = pr.proc_id) = 1
          AND proc_name IS NOT NULL AND modality IS NOT NULL AND (contrast_flag IS NULL OR contrast_flag IN ('Y', 'N'))
          AND length(proc_name) <= 150 AND length(modality) <= 10 AND coalesce(length(contrast_flag), 0) <= 1),
od AS (SELECT DISTINCT * FROM imaging_order),
od_keys AS (SELECT order_id, count(*) AS n FROM od GROUP BY order_id),
od_ok AS (SELECT od.* FROM od JOIN od_keys k ON k.order_id = od.order_id AND k.n = 1
          WHERE pat_id IS NOT NULL AND proc_id IS NOT NULL AND order_time IS NOT NULL
            AND (priority_ IS NULL OR priority_ IN ('STAT', 'ROUTINE', 'ASAP')) AND coalesce(length(priority_), 0) <= 10
            AND pat_id IN (SELECT pat_id FROM pt_ok) AND proc_id IN (SELECT proc_id FROM pr_ok)),
ex AS (SELECT DISTINCT * FROM imaging_exam),
ex_keys AS (SELECT exam_id, count(*) AS n FROM ex GROUP BY exam_id),
ex_ok AS (SELECT ex.* FROM ex JOIN ex_keys k ON k.exam_id = ex.exam_id AND k.n = 1
          WHERE order_id IS NOT NULL AND proc_id IS NOT NULL AND department_id IS NOT NULL
            AND coalesce(length(exam_status), 0) <= 20
            AND order_id IN (SELECT order_id FROM od_ok) AND proc_id IN (SELECT proc_id FROM pr_ok)
            AND department_id IN (SELECT department_id FROM dp_ok))
SELECT 'patient' AS table_name, (SELECT count(*) FROM patient) AS rows_read, (SELECT count(*) FROM pt_ok) AS rows_loaded,
       (SELECT count(*) FROM pt) - (SELECT count(*) FROM pt_ok) AS rows_rejected
UNION ALL SELECT 'department', (SELECT count(*) FROM department), (SELECT count(*) FROM dp_ok), (SELECT count(*) FROM dp) - (SELECT count(*) FROM dp_ok)
UNION ALL SELECT 'imaging_procedure', (SELECT count(*) FROM imaging_procedure), (SELECT count(*) FROM pr_ok), (SELECT count(*) FROM pr) - (SELECT count(*) FROM pr_ok)
UNION ALL SELECT 'imaging_order', (SELECT count(*) FROM imaging_order), (SELECT count(*) FROM od_ok), (SELECT count(*) FROM od) - (SELECT count(*) FROM od_ok)
UNION ALL SELECT 'imaging_exam', (SELECT count(*) FROM imaging_exam), (SELECT count(*) FROM ex_ok), (SELECT count(*) FROM ex) - (SELECT count(*) FROM ex_ok)
