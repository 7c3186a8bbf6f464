-- The five procedure names ordered most often; ties to the lower smallest procedure id.
WITH o AS (SELECT DISTINCT * FROM imaging_order), pr AS (SELECT DISTINCT * FROM imaging_procedure)
SELECT ct_exam_name, total_exams_ordered FROM (
  SELECT pr.proc_name AS ct_exam_name, count(*) AS total_exams_ordered, min(pr.proc_id) AS first_id
  FROM o JOIN pr ON o.proc_id = pr.proc_id GROUP BY pr.proc_name)
ORDER BY total_exams_ordered DESC, first_id LIMIT 5
