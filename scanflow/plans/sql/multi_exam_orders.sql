-- Order ids carried by two or more different exam ids.
SELECT order_id, count(DISTINCT exam_id) AS exam_count FROM imaging_exam
GROUP BY order_id HAVING count(DISTINCT exam_id) >= 2
