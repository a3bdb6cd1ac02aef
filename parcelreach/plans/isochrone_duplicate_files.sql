-- The polygon files whose text, line endings aside, equals another's (DuckDB).
SELECT file_path, min(file_path) OVER equal AS first_path, count(*) OVER equal AS copies, md5(content) AS md5
FROM (SELECT file_path, regexp_replace(geojson, '\r\n?', chr(10), 'g') AS content FROM isochrone_files)
WINDOW equal AS (PARTITION BY content)
QUALIFY copies > 1
