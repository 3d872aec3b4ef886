-- Each accepted play as it was delivered last.
SELECT * EXCLUDE (file_name, line_no)
FROM $csv_folder_load
QUALIFY row_number() OVER (PARTITION BY game_id, eventnum ORDER BY file_name DESC, line_no DESC) = 1
