SELECT * EXCLUDE (path, line, parsed) FROM json_events WHERE regexp_full_match(path, 'log-data/[^/]*/[^/]*/[^/]*\.json')
