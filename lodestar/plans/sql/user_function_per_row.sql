WITH b AS (SELECT track_id, list_sort(list_transform(
             list_filter(string_split(beats_start, ','), lambda x: regexp_full_match(x, ' *[0-9]+(\.[0-9]+)? *')),
             lambda x: CAST(trim(x) AS DOUBLE))) AS t FROM songs)
SELECT track_id, CASE WHEN len(t) >= 2 AND t[-1] > t[1] THEN greatest(1.0,
         list_max(list_transform(range(1, len(t)), lambda i: t[i + 1] - t[i])) * (len(t) - 1) / (t[-1] - t[1])) END AS unevenness
FROM b
