SELECT * FROM json_songs
