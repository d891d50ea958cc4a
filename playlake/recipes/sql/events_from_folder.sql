SELECT * EXCLUDE (path, line, parsed) FROM json_events
