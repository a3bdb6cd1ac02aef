-- The account numbers on more than a thousandth of all shapes (DuckDB).
SELECT if(digits <> '', coalesce(nullif(ltrim(digits, '0'), ''), '0'), 'none') AS account,
       count(*) AS shapes
FROM (SELECT regexp_replace(raw_id, '[^0-9]', '', 'g') AS digits FROM parcel_shapes)
GROUP BY account
HAVING 1000 * count(*) > (SELECT count(*) FROM parcel_shapes)
