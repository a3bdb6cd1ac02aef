-- One record per account of the printed reports (DuckDB).
WITH lines AS (
    SELECT *,
           contains(line_text, 'Effective Acres') AND contains(line_text, 'Imp HS:')
               AND contains(line_text, 'Market:') AS is_header
    FROM roll_lines
    WHERE layout = 'report'
),
carried AS (
    SELECT *,
           max(line_no) FILTER (is_header) OVER (PARTITION BY file_name ORDER BY line_no) AS header_no,
           string_split(regexp_extract(line_text, 'State Codes: (.*?)[\s\v\x{85}\pZ]Map ID:', 1), ',') AS listed
    FROM lines
),
codes AS (
    SELECT *, upper(regexp_replace(entry, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS code
    FROM (SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place FROM carried WHERE NOT is_header)
),
chosen AS (
    SELECT file_name,
           header_no AS line_no,
           first(code ORDER BY NOT regexp_matches(code, if(code_rule = 'any_m', '^[ABM]', '^[AB]|^(F1M|M1|M3)$')),
                               codes.line_no, place) AS use_code
    FROM codes LEFT JOIN county_sources USING (src)
    WHERE code <> ''
    GROUP BY file_name, header_no
),
headers AS (
    SELECT *, regexp_replace(regexp_extract(line_text, '[^\s\v\x{85}\pZ]+'), '[^0-9]', '', 'g') AS digits
    FROM lines
    WHERE is_header
)
SELECT src,
       file_name,
       line_no,
       repeat('0', 13 - length(digits)) || nullif(digits, '') AS tax_id,
       use_code,
       1::BIGINT AS units
FROM headers JOIN chosen USING (file_name, line_no)
