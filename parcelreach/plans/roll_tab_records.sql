-- The records of the tab-separated rolls (DuckDB).
WITH lines AS (
    SELECT *,
           [regexp_replace(field, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
            FOR field IN string_split(line_text, chr(9))] AS fields,
           nullif(regexp_replace(fields[1], '[^0-9]', '', 'g'), '') AS digits
    FROM roll_lines
)
SELECT src,
       file_name,
       line_no,
       repeat('0', 13 - length(digits)) || digits AS tax_id,
       nullif(upper(fields[2]), '') AS use_code,
       coalesce(try_cast(regexp_extract(fields[33], '^[+-]?[0-9]+$') AS BIGINT), 1) AS units
FROM lines
WHERE len(fields) = CASE layout WHEN 'tab37' THEN 37 WHEN 'tab31' THEN 31 END
