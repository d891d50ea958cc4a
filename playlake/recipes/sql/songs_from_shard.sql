SELECT * EXCLUDE (path, blank, parsed) FROM json_song_files
WHERE NOT blank AND regexp_full_match(path, 'song-data/A/A/A/[^/]*\.json')
