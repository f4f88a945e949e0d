SELECT line_id, file_id, line_no, reason FROM {{repaired_lines}} WHERE reason IS NOT NULL
