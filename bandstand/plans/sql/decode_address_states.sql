-- State label per cleaned arrival; codes without a label take the label of code '99'.
WITH labels AS (
  SELECT regexp_replace(regexp_extract(line, '^\s*(''[^'']*''|[0-9]+)\s*=\s*''(.*)''', 1), '[''\s]', '', 'g') AS code,
         rtrim(regexp_extract(line, '^\s*(''[^'']*''|[0-9]+)\s*=\s*''(.*)''', 2)) AS label, line_no
  FROM code_lines
  WHERE regexp_matches(line, '^\s*(''[^'']*''|[0-9]+)\s*=\s*''(.*)''')
    AND line_no > (SELECT min(line_no) FROM code_lines WHERE regexp_matches(line, '^\s*value\s+\$?statel\b'))
    AND line_no <= (SELECT min(line_no) FROM code_lines WHERE regexp_matches(line, ';\s*$')
                    AND line_no >= (SELECT min(line_no) FROM code_lines WHERE regexp_matches(line, '^\s*value\s+\$?statel\b')))
)
SELECT a.cicid AS id, a.i94addr AS us_state, coalesce(l.label, (SELECT label FROM labels WHERE code = '99')) AS state_name
FROM arrivals a LEFT JOIN labels l ON a.i94addr = l.code
WHERE a.i94mode IS NOT NULL AND NOT isnan(a.i94mode) AND a.i94mode <> 9
  AND a.i94yr IS NOT NULL AND NOT isnan(a.i94yr) AND a.i94mon IS NOT NULL AND NOT isnan(a.i94mon)
  AND a.i94cit IS NOT NULL AND NOT isnan(a.i94cit) AND a.i94res IS NOT NULL AND NOT isnan(a.i94res)
  AND a.i94port IS NOT NULL AND a.i94addr IS NOT NULL
