-- Daily top ten over all arrivals, with the number of arrival days that brought each window mentions and the latest one.
WITH m AS (
  SELECT ts - ts % 86400000 AS w, day, hashtag
  FROM (SELECT timestamp AS ts, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(hashtags) AS hashtag
        FROM arrival_log WHERE timestamp BETWEEN 0 AND 253402300799999)
  WHERE hashtag IS NOT NULL
), c AS (
  SELECT w, hashtag, count(*) AS mentions FROM m GROUP BY 1, 2
), d AS (
  SELECT w, count(DISTINCT day) AS revisions, max(day) AS last_arrival_day FROM m GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY w ORDER BY mentions DESC, hashtag) AS rank FROM c QUALIFY rank <= 10
)
SELECT w AS window_start_ms, hashtag, mentions, rank, revisions, last_arrival_day FROM r JOIN d USING (w)
