-- Visitors, median stay in days and favourite state per year and country of residence.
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
code_labels AS (
WITH opens AS (
  SELECT line_no AS o, regexp_extract(line, '^\s*value\s+\$?([A-Za-z_][A-Za-z0-9_]*)', 1) AS list_name
  FROM code_lines WHERE regexp_matches(line, '^\s*value\s+\$?[A-Za-z_]')
), spans AS (
  SELECT o, list_name, (SELECT min(line_no) FROM code_lines c WHERE regexp_matches(c.line, ';\s*$') AND c.line_no >= o) AS c
  FROM opens
), entries AS (
  SELECT line_no,
         regexp_replace(regexp_extract(line, '^\s*(''[^'']*''|[0-9]+)\s*=\s*''(.*)''', 1), '[''\s]', '', 'g') AS code,
         rtrim(regexp_extract(line, '^\s*(''[^'']*''|[0-9]+)\s*=\s*''(.*)''', 2)) AS label
  FROM code_lines WHERE regexp_matches(line, '^\s*(''[^'']*''|[0-9]+)\s*=\s*''(.*)''')
)
SELECT s.list_name, e.code, e.label FROM entries e JOIN spans s ON e.line_no BETWEEN s.o AND s.c
),
names AS (SELECT code, min(label) AS country_name FROM code_labels WHERE list_name = 'cntryl' GROUP BY code),
stays AS (
  SELECT *, date_diff('day', CAST(date_arrival AS DATE), CAST(date_depart AS DATE)) AS days FROM clean_arrivals
),
totals AS (
  SELECT year, country_res, sum(col_one) AS visitors, median(days) FILTER (days >= 0) AS median_stay FROM stays GROUP BY ALL
),
states AS (
  SELECT year, country_res, us_state, row_number() OVER (PARTITION BY year, country_res ORDER BY sum(col_one) DESC, us_state) AS place
  FROM stays GROUP BY year, country_res, us_state
)
SELECT year, country_res, country_name, visitors, median_stay, us_state AS top_state
FROM totals JOIN states USING (year, country_res) LEFT JOIN names ON code = CAST(CAST(country_res AS BIGINT) AS VARCHAR)
WHERE place = 1
