-- Finished exams repeating a patient's procedure within 30 days of an earlier exam's end.
WITH e AS (SELECT DISTINCT * FROM imaging_exam WHERE exam_start_dttm IS NOT NULL AND exam_end_dttm IS NOT NULL),
o AS (SELECT DISTINCT * FROM imaging_order),
p AS (SELECT row_number() OVER () AS rid, e.exam_id, o.pat_id, e.proc_id, e.exam_start_dttm AS s, e.exam_end_dttm AS en
      FROM e JOIN o ON e.order_id = o.order_id WHERE o.pat_id IS NOT NULL AND e.proc_id IS NOT NULL),
c AS (SELECT DISTINCT pat_id, proc_id, exam_id, en FROM p),
m AS (SELECT p.rid, p.exam_id, p.pat_id, p.proc_id, p.s, c.exam_id AS prev_id, c.en AS prev_en,
             row_number() OVER (PARTITION BY p.rid ORDER BY c.en DESC, c.exam_id DESC) AS rn
      FROM p JOIN c ON c.pat_id = p.pat_id AND c.proc_id = p.proc_id AND c.exam_id <> p.exam_id AND c.en <= p.s)
SELECT exam_id, pat_id, proc_id, prev_id AS previous_exam_id, CAST(trunc((epoch_us(s) - epoch_us(prev_en)) / 60000000.0) AS BIGINT) AS gap_minutes
FROM m WHERE rn = 1 AND epoch_us(s) - epoch_us(prev_en) <= 2592000000000
