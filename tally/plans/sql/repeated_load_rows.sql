SELECT 'text' AS source, file_id, line_no, count(*) AS copies FROM text_lines
GROUP BY file_id, line_no HAVING count(*) >= 2
UNION ALL
SELECT 'number' AS source, file_id, line_no, count(*) AS copies FROM number_lines
GROUP BY file_id, line_no HAVING count(*) >= 2
