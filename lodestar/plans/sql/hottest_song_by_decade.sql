WITH k AS (SELECT CAST(year - (year % 10 + 10) % 10 AS VARCHAR) || 's' AS decade, * FROM songs
           WHERE year > 0 AND song_hotness > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY song_hotness DESC, track_id ASC) AS rk FROM k)
SELECT decade, artist_name, title, year, song_hotness FROM r WHERE rk = 1
