-- Visitors present per state and day: every stay spelled out day by day.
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
stays AS (
  SELECT us_state, CAST(date_arrival AS DATE) AS come, CAST(date_depart AS DATE) AS go FROM clean_arrivals WHERE date_depart >= date_arrival
), days AS (
  SELECT us_state, come, go, CAST(unnest(generate_series(come, go, INTERVAL 1 DAY)) AS DATE) AS day FROM stays
)
SELECT us_state, day, count(*) AS present, count(*) FILTER (WHERE come = day) AS arrived, count(*) FILTER (WHERE go = day) AS departed
FROM days GROUP BY us_state, day
