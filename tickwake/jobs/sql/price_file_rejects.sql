-- uses: screened_lines
SELECT message_id, file_name, raw_line, reason FROM screened_lines WHERE reason IS NOT NULL
