-- Distinct finished exams per calendar day of their end.
SELECT CAST(exam_end_dttm AS DATE) AS ct_exam_date, count(*) AS total_exams
FROM (SELECT DISTINCT * FROM imaging_exam WHERE exam_end_dttm IS NOT NULL)
GROUP BY 1
