-- The offsets at which each county's known ids end in its fixed-width rolls (DuckDB).
WITH ids AS (
    SELECT DISTINCT src, ltrim(regexp_replace(raw_id, '[^0-9]', '', 'g'), '0') AS account
    FROM parcel_shapes
    WHERE length(account) >= 5
),
lines AS (
    SELECT src, regexp_replace(line_text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS line
    FROM roll_lines
    WHERE layout IN ('wide', 'narrow') AND contains(line_text, 'A1')
),
matches AS (
    SELECT src, account, string_split(line, account) AS gaps, unnest(range(1, len(gaps))) AS turn
    FROM lines JOIN ids USING (src)
    WHERE contains(line, account)
)
SELECT src,
       (length(array_to_string(gaps[1:turn], '')) + turn * length(account))::INTEGER AS end_offset,
       count(*) AS hits
FROM matches
GROUP BY ALL
