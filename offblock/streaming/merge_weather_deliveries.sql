-- uses: timed_reports
WITH delivered AS (
    SELECT station, hour_utc, year(received_at)::int AS batch,
        min({'date_utc': date_utc, 'reading_id': reading_id}) AS report
    FROM timed_reports
    GROUP BY ALL
), standing AS (
    SELECT *, min(report) OVER (PARTITION BY station, hour_utc ORDER BY batch) AS best FROM delivered
)
SELECT station, hour_utc, min(best).date_utc AS date_utc, min(best).reading_id AS reading_id,
    min(batch) AS first_batch, (count(DISTINCT best) - 1)::int AS revisions
FROM standing
GROUP BY station, hour_utc
