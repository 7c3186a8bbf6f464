-- Times of over 30 minutes within a day without a running scan, between two scans of a department.
WITH s AS (SELECT department_id, exam_start_dttm AS s, exam_end_dttm AS e FROM imaging_exam
           WHERE exam_end_dttm > exam_start_dttm),
g AS (SELECT department_id, s AS gap_end, max(e) OVER (PARTITION BY department_id ORDER BY s
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start FROM s)
SELECT department_id, gap_start::DATE AS idle_date, gap_start, gap_end,
       trunc(epoch(gap_end - gap_start) / 60)::BIGINT AS gap_minutes
FROM g WHERE gap_start::DATE = gap_end::DATE AND trunc(epoch(gap_end - gap_start) / 60) > 30
