-- uses: loaded_trips
SELECT * EXCLUDE (source_table) FROM loaded_trips
