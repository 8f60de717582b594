-- Each record with the deliveries that brought it; the next one kept is the first over 63 days after the last.
WITH RECURSIVE sent AS (
    SELECT * EXCLUDE (received_at), list_sort(list(DISTINCT received_at)) AS times
    FROM trip_feed GROUP BY ALL
), kept AS (
    SELECT times[1] AS received_at, * FROM sent
    UNION ALL
    SELECT list_filter(times, lambda t: t > received_at + INTERVAL 63 DAY)[1], * EXCLUDE (received_at)
    FROM kept WHERE times[-1] > received_at + INTERVAL 63 DAY
)
SELECT * EXCLUDE (times) FROM kept
