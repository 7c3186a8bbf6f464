-- Exams per department and modality of the performed procedure.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), pr AS (SELECT DISTINCT * FROM imaging_procedure)
SELECT e.department_id, pr.modality, count(*) AS exams, count(*) FILTER (WHERE e.exam_status = 'COMPLETED') AS completed
FROM e JOIN pr ON e.proc_id = pr.proc_id GROUP BY 1, 2
