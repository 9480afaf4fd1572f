-- Record year minus birth year when positive.
SELECT cicid AS id, CASE WHEN i94yr - biryear > 0 THEN i94yr - biryear END AS approx_age FROM arrivals
