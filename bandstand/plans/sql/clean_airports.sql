-- Open US airports with state and coordinates.
WITH clean_airports AS (
  SELECT ident, type AS airport_type, name AS airport_name, iso_country, replace(iso_region, 'US-', '') AS us_state,
         municipality AS us_city_name, gps_code, iata_code, local_code,
         TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE) AS lat,
         TRY_CAST(trim(string_split(coordinates, ',')[2]) AS DOUBLE) AS lon
  FROM airport_codes
  WHERE iso_country = 'US' AND type <> 'closed'
)
SELECT * FROM clean_airports
