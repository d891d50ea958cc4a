SELECT * FROM activity_log WHERE page = 'NextSong'
