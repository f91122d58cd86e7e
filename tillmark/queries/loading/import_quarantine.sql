-- uses: parsed_lines
SELECT line_id, file_name, reason, field_no FROM parsed_lines WHERE reason IS NOT NULL
