SELECT file_name, run_id, kind, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split_regex(body, '\r\n|\r|\n') AS lines FROM report_files)
