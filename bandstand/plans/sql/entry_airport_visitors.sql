-- Air visitors per airport of entry and year, against the population of the airport's city.
WITH clean_arrivals AS (
  SELECT cicid AS id, i94yr AS year, i94mon AS month, i94cit AS country_cit, i94res AS country_res,
         i94port AS entry_point,
         CASE WHEN arrdate IS NULL OR arrdate = 0 THEN NULL
              ELSE strftime(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER), '%Y-%m-%d') END AS date_arrival,
         CASE WHEN depdate IS NULL OR depdate = 0 THEN NULL
              ELSE strftime(DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER), '%Y-%m-%d') END AS date_depart,
         i94mode AS mode_transport, i94addr AS us_state, i94bir AS visitor_age, i94visa AS visa_type, count AS col_one
  FROM arrivals
  WHERE i94mode IS NOT NULL AND NOT isnan(i94mode) AND i94mode <> 9
    AND i94yr IS NOT NULL AND NOT isnan(i94yr) AND i94mon IS NOT NULL AND NOT isnan(i94mon)
    AND i94cit IS NOT NULL AND NOT isnan(i94cit) AND i94res IS NOT NULL AND NOT isnan(i94res)
    AND i94port IS NOT NULL AND i94addr IS NOT NULL
),
clean_airports AS (
  SELECT ident, type AS airport_type, name AS airport_name, iso_country, replace(iso_region, 'US-', '') AS us_state,
         municipality AS us_city_name, gps_code, iata_code, local_code,
         TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE) AS lat,
         TRY_CAST(trim(string_split(coordinates, ',')[2]) AS DOUBLE) AS lon
  FROM airport_codes
  WHERE iso_country = 'US' AND type <> 'closed'
),
clean_demographics AS (
  SELECT city AS us_city_name, state AS us_state_name, TRY_CAST(trunc(TRY_CAST(trim(median_age) AS DOUBLE)) AS INTEGER) AS median_age,
         TRY_CAST(trunc(TRY_CAST(trim(male_population) AS DOUBLE)) AS INTEGER) AS male_pop, TRY_CAST(trunc(TRY_CAST(trim(female_population) AS DOUBLE)) AS INTEGER) AS female_pop,
         TRY_CAST(trunc(TRY_CAST(trim(total_population) AS DOUBLE)) AS INTEGER) AS total_pop, TRY_CAST(trunc(TRY_CAST(trim(number_of_veterans) AS DOUBLE)) AS INTEGER) AS veterans_pop,
         TRY_CAST(trunc(TRY_CAST(trim(foreign_born) AS DOUBLE)) AS INTEGER) AS foreign_born_pop, TRY_CAST(trim(average_household_size) AS DOUBLE) AS mean_hhold_size,
         state_code AS us_state, race AS ethno_group, TRY_CAST(trunc(TRY_CAST(trim(count) AS DOUBLE)) AS INTEGER) AS total_count
  FROM city_demographics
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
entries AS (
  SELECT p.ident, CAST(a.year AS INTEGER) AS year, CAST(sum(a.col_one) AS BIGINT) AS total_visitors
  FROM clean_arrivals a JOIN port_airports p ON p.port_code = a.entry_point
  WHERE a.mode_transport = 1 GROUP BY ALL
),
cities AS (SELECT us_state, us_city_name, max(total_pop) AS total_pop FROM city_population_dim GROUP BY ALL)
SELECT e.ident, e.year, f.airport_type, f.airport_name, f.us_state, f.us_city_name, e.total_visitors, c.total_pop,
       e.total_visitors / nullif(c.total_pop, 0) AS ratio
FROM entries e JOIN clean_airports f ON f.ident = e.ident
LEFT JOIN cities c ON c.us_state = f.us_state AND c.us_city_name = f.us_city_name
