-- Finished exams per Monday-based week and the change from the week before.
WITH w AS (SELECT CAST(date_trunc('week', exam_end_dttm) AS DATE) AS week_start, count(*) AS exams
           FROM (SELECT DISTINCT * FROM imaging_exam WHERE exam_end_dttm IS NOT NULL) GROUP BY 1)
SELECT a.week_start, a.exams, coalesce(b.exams, 0) AS prev_exams, a.exams - coalesce(b.exams, 0) AS change
FROM w a LEFT JOIN w b ON b.week_start = a.week_start - 7
