-- Every cell of the census survey as a number (DuckDB).
WITH cells AS (
    SELECT string_split(geo_id, 'US')[-1] AS tract,
           regexp_replace(header, '^percent_', 'pct_') AS measure,
           regexp_replace(cell, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS cell
    FROM (SELECT * EXCLUDE (tract) FROM survey_rows)
    UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(* EXCLUDE (geo_id))))
),
plain AS (
    SELECT *, regexp_replace(cell, if(starts_with(measure, 'pct_'), '[$,%]', '[$,]'), '', 'g') AS digits
    FROM cells
)
SELECT tract,
       measure,
       CASE WHEN cell = '250,000+' THEN 250000
            WHEN cell = '2,500-' THEN 2500
            WHEN regexp_full_match(digits, '[-+0-9.eE]+') AND isfinite(try_cast(digits AS DOUBLE))
            THEN try_cast(digits AS DOUBLE) / if(starts_with(measure, 'pct_'), 100, 1)
       END AS value
FROM plain
