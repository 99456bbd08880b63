-- The lines that are neither empty nor a header, with their fields as written; null if the quoting is broken.
SELECT line_id, file_name, line,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*')
            THEN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) END AS fields
FROM export_lines
WHERE line <> '' AND split_part(line, ',', 1) NOT IN ('id_grid', '"id_grid"')
