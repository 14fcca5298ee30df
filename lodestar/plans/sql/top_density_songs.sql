WITH d AS (SELECT track_id, artist_name, title, len(string_split(segments_start, ',')) / duration::DOUBLE AS density
           FROM songs WHERE duration > 0 AND segments_start IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY density DESC, track_id ASC) AS INTEGER) AS rank, artist_name, title, density
FROM d ORDER BY density DESC, track_id ASC LIMIT 50
