-- Scans and scanning minutes per department and start date.
SELECT department_id, CAST(exam_start_dttm AS DATE) AS start_date, count(*) AS exams,
       CAST(sum(CAST(trunc((epoch_us(exam_end_dttm) - epoch_us(exam_start_dttm)) / 60000000.0) AS BIGINT)) AS BIGINT) AS busy_minutes
FROM (SELECT DISTINCT * FROM imaging_exam
      WHERE exam_start_dttm IS NOT NULL AND exam_end_dttm IS NOT NULL AND exam_end_dttm >= exam_start_dttm)
GROUP BY 1, 2
