-- Share of NO_SHOW exams by ISO weekday of the order and priority.
WITH e AS (SELECT DISTINCT * FROM imaging_exam), o AS (SELECT DISTINCT * FROM imaging_order),
g AS (SELECT CAST(isodow(o.order_time) AS INTEGER) AS weekday, o.priority_ AS priority, count(*) AS exams,
             count(*) FILTER (WHERE e.exam_status = 'NO_SHOW') AS no_shows
      FROM e JOIN o ON e.order_id = o.order_id WHERE o.order_time IS NOT NULL GROUP BY 1, 2)
SELECT weekday, priority, exams, no_shows, CASE WHEN exams = 0 THEN NULL ELSE CAST((200000 * no_shows + exams) // (2 * exams) AS DOUBLE) / 100000 END AS no_show_rate FROM g
