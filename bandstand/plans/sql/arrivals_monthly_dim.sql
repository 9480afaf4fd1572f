-- Visitors per state, mode, visa, year and month.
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
arrivals_monthly_dim AS (
  SELECT us_state, CAST(trunc(mode_transport) AS INTEGER) AS mode_transport, CAST(trunc(visa_type) AS INTEGER) AS visa_type,
         CAST(trunc(year) AS INTEGER) AS year, CAST(trunc(month) AS INTEGER) AS month,
         CAST(trunc(sum(col_one)) AS INTEGER) AS total_visitors
  FROM clean_arrivals
  GROUP BY ALL
)
SELECT * FROM arrivals_monthly_dim
