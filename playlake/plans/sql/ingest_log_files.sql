SELECT * EXCLUDE (line, parsed), CASE WHEN NOT parsed THEN line END AS bad_line FROM json_events
