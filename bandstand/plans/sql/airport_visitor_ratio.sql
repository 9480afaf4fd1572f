-- Large airports by state air visitors in 2016 over city population.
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
clean_demographics AS (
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
),
arrivals_monthly_dim AS (
  SELECT us_state, CAST(trunc(mode_transport) AS INTEGER) AS mode_transport, CAST(trunc(visa_type) AS INTEGER) AS visa_type,
         CAST(trunc(year) AS INTEGER) AS year, CAST(trunc(month) AS INTEGER) AS month,
         CAST(trunc(sum(col_one)) AS INTEGER) AS total_visitors
  FROM clean_arrivals
  GROUP BY ALL
),
airport_visits_fact AS (
  SELECT DISTINCT m.us_state, m.mode_transport, m.visa_type, a.us_city_name, a.airport_type, a.airport_name
  FROM arrivals_monthly_dim m JOIN airport_city_dim a ON m.us_state = a.us_state
),
airport_visitor_ratio AS (
  SELECT s.us_state, s.us_city_name, s.airport_name, s.total_visitors, c.total_pop,
         CASE WHEN c.total_pop = 0 OR c.total_pop IS NULL THEN NULL ELSE s.total_visitors / c.total_pop END AS ratio
  FROM (
    SELECT f.us_state, f.us_city_name, f.airport_name, CAST(sum(m.total_visitors) AS BIGINT) AS total_visitors
    FROM airport_visits_fact f JOIN arrivals_monthly_dim m
      ON f.us_state = m.us_state AND f.mode_transport = m.mode_transport AND f.visa_type = m.visa_type
    WHERE m.year = 2016 AND f.mode_transport = 1 AND f.airport_type = 'large_airport'
    GROUP BY ALL
  ) s JOIN city_population_dim c ON s.us_state = c.us_state AND s.us_city_name = c.us_city_name
)
SELECT * FROM airport_visitor_ratio ORDER BY ratio DESC NULLS LAST
