-- For each date, the station or stations with the widest daily temperature range.
-- The result is that of pairing every unflagged TMIN reading with every unflagged
-- TMAX reading of the same station and date, dropping NULL ranges and keeping the
-- pairs tied for each date's widest range.  A station-day's widest pair is its
-- highest TMAX with its lowest TMIN and occurs n_hi * n_lo times, so the pairs
-- are never formed: readings are counted per value, reduced to each
-- station-day's extremes, ranked per date, and only the winners are repeated.
WITH counted AS (
  SELECT station, date, observation, value, count(*) AS n
  FROM observations
  WHERE qflag IS NULL AND observation IN ('TMIN', 'TMAX') AND value IS NOT NULL
  GROUP BY station, date, observation, value
), days AS (
  SELECT station, date,
         max(value) FILTER (WHERE observation = 'TMAX') AS hi,
         max_by(n, value) FILTER (WHERE observation = 'TMAX') AS n_hi,
         min(value) FILTER (WHERE observation = 'TMIN') AS lo,
         min_by(n, value) FILTER (WHERE observation = 'TMIN') AS n_lo
  FROM counted
  GROUP BY station, date
), ranked AS (
  SELECT date, station, (CAST(hi AS BIGINT) - CAST(lo AS BIGINT)) / 10.0D AS range, n_hi * n_lo AS copies,
         rank() OVER (PARTITION BY date ORDER BY CAST(hi AS BIGINT) - CAST(lo AS BIGINT) DESC) AS place
  FROM days
  WHERE hi IS NOT NULL AND lo IS NOT NULL
)
SELECT date, station, range
FROM ranked LATERAL VIEW explode(sequence(1, copies)) repeated AS copy
WHERE place = 1
ORDER BY date, station
