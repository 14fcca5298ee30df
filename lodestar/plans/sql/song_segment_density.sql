SELECT track_id, CAST(len(string_split(segments_start, ',')) AS INTEGER) AS segments,
       len(string_split(segments_start, ',')) / duration::DOUBLE AS density
FROM songs WHERE duration > 0 AND segments_start IS NOT NULL
