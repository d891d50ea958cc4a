SELECT * FROM song_versions
