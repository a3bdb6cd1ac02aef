-- The polygons still to be requested, with each provider's parameters (DuckDB).
WITH forms (provider, travel_mode, api_mode, shortest, longest, departure) AS (
    VALUES ('otp', 'walk', 'WALK', 15, 120, '01-15-2020 4:30pm'),
           ('otp', 'transit', 'TRANSIT,WALK', 15, 120, '01-15-2020 4:30pm'),
           ('mapbox', 'drive', 'driving', 15, 60, NULL),
           ('bing', 'walk', 'walk', 30, 30, '1/15/2020 20:30Z'),
           ('bing', 'drive', 'drive', 30, 30, '1/15/2020 20:30Z'),
           ('traveltime', 'walk', 'walking', 30, 30, '2020-09-02T20:30:00Z'),
           ('traveltime', 'drive', 'driving', 30, 30, '2020-09-02T20:30:00Z'),
           ('traveltime', 'transit', 'public_transport', 30, 30, '2020-09-02T20:30:00Z')
),
trips AS (
    SELECT *, unnest(generate_series(shortest, longest, 15))::INTEGER AS travel_minutes FROM forms
),
requests AS (
    SELECT *, unnest((SELECT list(trips) FROM trips), recursive := true)
    FROM campus_rows
    WHERE regexp_full_match(unitid_ipeds, '\s*[+-]?[0-9]+\s*') AND regexp_full_match(opeid8, '\s*[+-]?[0-9]+\s*')
      AND isfinite(try_cast(latitude AS DOUBLE)) AND isfinite(try_cast(longitude AS DOUBLE))
)
SELECT provider || '/' || concat_ws('-', unitid_ipeds, opeid8, travel_mode, if(longest > 30, travel_minutes, NULL))
           || '.geojson' AS file_path,
       campus_id,
       provider,
       travel_mode,
       travel_minutes,
       if(provider = 'mapbox', longitude || ',' || latitude, latitude || ',' || longitude) AS origin,
       api_mode,
       travel_minutes * if(provider = 'mapbox', 1, 60) AS cutoff,
       departure
FROM requests
WHERE file_path NOT IN (SELECT existing.file_path FROM isochrone_files AS existing)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY campus_id) = 1
