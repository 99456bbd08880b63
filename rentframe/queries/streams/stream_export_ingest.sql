-- uses: export_records, csv_rejected_lines
SELECT l.file_name, count(*) AS n_lines, count(*) - count(r.line_id) AS n_skipped,
       count(q.line_id) AS n_rejected, count(r.line_id) - count(q.line_id) AS n_accepted
FROM export_lines l
LEFT JOIN export_records r ON r.line_id = l.line_id
LEFT JOIN csv_rejected_lines q ON q.line_id = l.line_id
GROUP BY l.file_name
