SELECT * EXCLUDE (file_id, line_no, reason) FROM {{repaired_lines}} WHERE reason IS NULL
