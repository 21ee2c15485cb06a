-- uses: buffer_records
SELECT seq, file_name, raw_line, reason FROM buffer_records WHERE reason IS NOT NULL
