-- Artists by listeners per week, with the rank of the week before.
WITH c AS (
  SELECT CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start, artist AS artist_name, count(*) AS plays,
         count(DISTINCT nullif(userId, '')) AS listeners
  FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY ALL
), r AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY listeners DESC, plays DESC) AS chart_rank FROM c)
SELECT r.*, b.chart_rank AS previous_rank
FROM r LEFT JOIN r b ON b.artist_name = r.artist_name AND b.week_start = r.week_start - 7
