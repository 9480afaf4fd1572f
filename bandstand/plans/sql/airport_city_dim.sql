-- Airports in a city with demographics.
WITH clean_demographics AS (
  SELECT city AS us_city_name, state AS us_state_name, TRY_CAST(trunc(TRY_CAST(trim(median_age) AS DOUBLE)) AS INTEGER) AS median_age,
         TRY_CAST(trunc(TRY_CAST(trim(male_population) AS DOUBLE)) AS INTEGER) AS male_pop, TRY_CAST(trunc(TRY_CAST(trim(female_population) AS DOUBLE)) AS INTEGER) AS female_pop,
         TRY_CAST(trunc(TRY_CAST(trim(total_population) AS DOUBLE)) AS INTEGER) AS total_pop, TRY_CAST(trunc(TRY_CAST(trim(number_of_veterans) AS DOUBLE)) AS INTEGER) AS veterans_pop,
         TRY_CAST(trunc(TRY_CAST(trim(foreign_born) AS DOUBLE)) AS INTEGER) AS foreign_born_pop, TRY_CAST(trim(average_household_size) AS DOUBLE) AS mean_hhold_size,
         state_code AS us_state, race AS ethno_group, TRY_CAST(trunc(TRY_CAST(trim(count) AS DOUBLE)) AS INTEGER) AS total_count
  FROM city_demographics
),
clean_airports AS (
  SELECT ident, type AS airport_type, name AS airport_name, iso_country, replace(iso_region, 'US-', '') AS us_state,
         municipality AS us_city_name, gps_code, iata_code, local_code,
         TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE) AS lat,
         TRY_CAST(trim(string_split(coordinates, ',')[2]) AS DOUBLE) AS lon
  FROM airport_codes
  WHERE iso_country = 'US' AND type <> 'closed'
),
city_population_dim AS (
  SELECT us_state, us_state_name, us_city_name, male_pop, female_pop, total_pop, veterans_pop, foreign_born_pop,
         mean_hhold_size, median_age,
         TRY_CAST(trunc(avg(CASE WHEN ethno_group = 'American Indian and Alaska Native' THEN total_count END)) AS INTEGER) AS american_native, TRY_CAST(trunc(avg(CASE WHEN ethno_group = 'Asian' THEN total_count END)) AS INTEGER) AS asian,
         TRY_CAST(trunc(avg(CASE WHEN ethno_group = 'Black or African-American' THEN total_count END)) AS INTEGER) AS american_black, TRY_CAST(trunc(avg(CASE WHEN ethno_group = 'Hispanic or Latino' THEN total_count END)) AS INTEGER) AS hispanic_latino,
         TRY_CAST(trunc(avg(CASE WHEN ethno_group = 'White' THEN total_count END)) AS INTEGER) AS white
  FROM clean_demographics
  GROUP BY ALL
),
airport_city_dim AS (
  SELECT DISTINCT ident, airport_type, airport_name, us_city_name, us_state, local_code, lat, lon
  FROM clean_airports a
  WHERE EXISTS (SELECT 1 FROM city_population_dim c WHERE c.us_state = a.us_state AND c.us_city_name = a.us_city_name)
)
SELECT * FROM airport_city_dim
