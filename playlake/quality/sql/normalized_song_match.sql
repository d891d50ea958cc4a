SELECT artist, song, min(song_id) AS song_id, count(DISTINCT song_id) AS n_candidates, n_plays
FROM (SELECT artist, song, count(*) AS n_plays FROM plays ANTI JOIN lookup USING (artist, song) GROUP BY ALL)
JOIN known
  ON trim(regexp_replace(lower(nfc_normalize(artist)), ' +', ' ', 'g'), ' ')
   = trim(regexp_replace(lower(nfc_normalize(artist_name)), ' +', ' ', 'g'), ' ')
 AND trim(regexp_replace(lower(nfc_normalize(song)), ' +', ' ', 'g'), ' ')
   = trim(regexp_replace(lower(nfc_normalize(title)), ' +', ' ', 'g'), ' ')
GROUP BY ALL
