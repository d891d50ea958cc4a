SELECT path,
       CASE WHEN blank THEN 'blank' WHEN NOT parsed THEN 'unparsable'
            WHEN coalesce(song_id, '') = '' THEN 'no_song_id' WHEN coalesce(artist_id, '') = '' THEN 'no_artist_id'
            WHEN coalesce(title, '') = '' THEN 'no_title' WHEN coalesce(artist_name, '') = '' THEN 'no_artist_name'
            ELSE 'ok' END AS verdict,
       * EXCLUDE (path, blank, parsed)
FROM json_song_files
