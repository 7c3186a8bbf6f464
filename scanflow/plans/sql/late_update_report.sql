-- Updates, late updates and worst lateness per source system and event date.
WITH u AS (SELECT DISTINCT * FROM exam_update),
l AS (SELECT source_system, CAST(event_time AS DATE) AS event_date,
             CAST(trunc((epoch_us(received_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS late FROM u)
SELECT source_system, event_date, count(*) AS updates, count(*) FILTER (WHERE late > 3600) AS late_updates,
       max(late) AS max_lateness_seconds
FROM l GROUP BY 1, 2
