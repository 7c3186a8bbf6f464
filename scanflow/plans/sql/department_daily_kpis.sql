-- Finished volume, STAT count and turnaround per department and end date.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order),
p AS (SELECT e.department_id, CAST(e.exam_end_dttm AS DATE) AS end_date, o.priority_,
             CAST(trunc((epoch_us(e.exam_end_dttm) - epoch_us(o.order_time)) / 60000000.0) AS BIGINT) AS w
      FROM e JOIN o ON e.order_id = o.order_id WHERE e.exam_end_dttm IS NOT NULL)
SELECT department_id, end_date, count(*) AS finished_exams,
       count(*) FILTER (WHERE priority_ = 'STAT') AS stat_exams, CASE WHEN count(w) = 0 THEN NULL ELSE sign(sum(w)::DOUBLE) * CAST((200 * abs(sum(w)::HUGEINT) + count(w)) // (2 * count(w)) AS DOUBLE) / 100 END AS avg_to_end, max(w) AS max_to_end
FROM p GROUP BY 1, 2
