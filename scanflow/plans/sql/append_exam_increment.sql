-- Export rows appended to the exam table: new, unambiguous ids with known references.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM exam_csv_lines),
c AS (SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text FROM l),
ne AS (SELECT * FROM c WHERE text <> ''),
hd AS (SELECT file_name, min(line_no) AS hno, arg_min(text, line_no) AS header FROM ne GROUP BY file_name),
b AS (SELECT ne.file_name, ne.line_no, string_split(ne.text, ',') AS parts FROM ne JOIN hd USING (file_name)
      WHERE hd.header = 'EXAM_ID,ORDER_ID,PROC_ID,DEPARTMENT_ID,EXAM_START_DTTM,EXAM_END_DTTM,EXAM_STATUS' AND ne.line_no > hd.hno),
f AS (SELECT file_name, line_no, len(parts) AS nf,
             CASE WHEN parts[1] IN ('NULL', '') THEN NULL ELSE parts[1] END AS f1,
             CASE WHEN parts[2] IN ('NULL', '') THEN NULL ELSE parts[2] END AS f2,
             CASE WHEN parts[3] IN ('NULL', '') THEN NULL ELSE parts[3] END AS f3,
             CASE WHEN parts[4] IN ('NULL', '') THEN NULL ELSE parts[4] END AS f4,
             CASE WHEN parts[5] IN ('NULL', '') THEN NULL ELSE parts[5] END AS f5,
             CASE WHEN parts[6] IN ('NULL', '') THEN NULL ELSE parts[6] END AS f6,
             CASE WHEN parts[7] IN ('NULL', '') THEN NULL ELSE parts[7] END AS f7 FROM b),
t AS (SELECT file_name, line_no, nf,
             CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS exam_id, f1,
             CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS order_id, f2,
             CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS proc_id, f3,
             CASE WHEN regexp_full_match(f4, '-?[0-9]+') THEN TRY_CAST(f4 AS INTEGER) END AS department_id, f4,
             CASE WHEN regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f5, '%Y-%m-%d %H:%M:%S') END AS exam_start_dttm, f5,
             CASE WHEN regexp_full_match(f6, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f6, '%Y-%m-%d %H:%M:%S') END AS exam_end_dttm, f6,
             f7 AS exam_status FROM f),
good AS (SELECT file_name, CAST(line_no AS INTEGER) AS line_no, exam_id, order_id, proc_id, department_id,
                CAST(exam_start_dttm AS TIMESTAMP) AS exam_start_dttm, CAST(exam_end_dttm AS TIMESTAMP) AS exam_end_dttm, exam_status
         FROM t WHERE nf = 7 AND (f1 IS NULL OR exam_id IS NOT NULL) AND (f2 IS NULL OR order_id IS NOT NULL)
           AND (f3 IS NULL OR proc_id IS NOT NULL) AND (f4 IS NULL OR department_id IS NOT NULL)
           AND (f5 IS NULL OR exam_start_dttm IS NOT NULL) AND (f6 IS NULL OR exam_end_dttm IS NOT NULL)),
inc AS (SELECT DISTINCT exam_id, order_id, proc_id, department_id, exam_start_dttm, exam_end_dttm, exam_status FROM good),
acc AS (SELECT i.* FROM inc i
        WHERE NOT EXISTS (SELECT 1 FROM imaging_exam x WHERE x.exam_id = i.exam_id)
          AND (SELECT count(*) FROM inc j WHERE j.exam_id = i.exam_id) = 1
          AND EXISTS (SELECT 1 FROM imaging_order o WHERE o.order_id = i.order_id)
          AND EXISTS (SELECT 1 FROM imaging_procedure p WHERE p.proc_id = i.proc_id)
          AND EXISTS (SELECT 1 FROM department d WHERE d.department_id = i.department_id))
SELECT * FROM acc
