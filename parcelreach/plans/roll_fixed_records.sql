-- The records of the fixed-width rolls (DuckDB).
WITH cells AS (
    SELECT *,
           regexp_replace(if(layout = 'wide', line_text[547:596], line_text[1:12]), '[^0-9]', '', 'g') AS digits,
           regexp_replace(if(layout = 'wide', line_text[2742:2751], line_text[64:65]),
                          '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS code
    FROM roll_lines
    WHERE layout IN ('wide', 'narrow')
)
SELECT src,
       file_name,
       line_no,
       repeat('0', 13 - length(digits)) || nullif(digits, '') AS tax_id,
       upper(code) AS use_code,
       1::BIGINT AS units
FROM cells
WHERE code <> ''
