SELECT * EXCLUDE (blank, parsed) FROM json_song_files
WHERE parsed AND regexp_full_match(path, 'song-data/A/A/A/[^/]*\.json')
