WITH u AS (SELECT DISTINCT url FROM crawl_pages),
d AS (SELECT url, regexp_matches(url, '^https?://.*/(\d{4})/(\d{2})/(\d{2})/') AS s,
             regexp_matches(url, '^https?://.*/(\d{8})/') AS c,
             regexp_extract(url, '^https?://.*/(\d{8})/', 1) AS digits FROM u)
SELECT url,
       CASE WHEN s THEN regexp_extract(url, '^https?://.*/(\d{4})/(\d{2})/(\d{2})/', 1) WHEN c THEN substr(digits, 1, 4) END AS year,
       CASE WHEN s THEN regexp_extract(url, '^https?://.*/(\d{4})/(\d{2})/(\d{2})/', 2) WHEN c THEN substr(digits, 5, 2) END AS month,
       CASE WHEN s THEN regexp_extract(url, '^https?://.*/(\d{4})/(\d{2})/(\d{2})/', 3) WHEN c THEN substr(digits, 7, 2) END AS day
FROM d
