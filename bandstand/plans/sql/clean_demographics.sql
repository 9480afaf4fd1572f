-- Typed and renamed demographics.
WITH clean_demographics AS (
  SELECT city AS us_city_name, state AS us_state_name, TRY_CAST(trunc(TRY_CAST(trim(median_age) AS DOUBLE)) AS INTEGER) AS median_age,
         TRY_CAST(trunc(TRY_CAST(trim(male_population) AS DOUBLE)) AS INTEGER) AS male_pop, TRY_CAST(trunc(TRY_CAST(trim(female_population) AS DOUBLE)) AS INTEGER) AS female_pop,
         TRY_CAST(trunc(TRY_CAST(trim(total_population) AS DOUBLE)) AS INTEGER) AS total_pop, TRY_CAST(trunc(TRY_CAST(trim(number_of_veterans) AS DOUBLE)) AS INTEGER) AS veterans_pop,
         TRY_CAST(trunc(TRY_CAST(trim(foreign_born) AS DOUBLE)) AS INTEGER) AS foreign_born_pop, TRY_CAST(trim(average_household_size) AS DOUBLE) AS mean_hhold_size,
         state_code AS us_state, race AS ethno_group, TRY_CAST(trunc(TRY_CAST(trim(count) AS DOUBLE)) AS INTEGER) AS total_count
  FROM city_demographics
)
SELECT * FROM clean_demographics
