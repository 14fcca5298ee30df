SELECT artist_name, count(*) AS songs, avg(song_hotness) AS avg_song_hotness, avg(tempo) AS avg_tempo,
       avg(duration::DOUBLE) AS avg_duration, min(CASE WHEN year > 0 THEN year END) AS first_year,
       max(CASE WHEN year > 0 THEN year END) AS last_year
FROM songs GROUP BY artist_name
