-- Each complete request with its last attempt: the first good one, or else the third.
WITH tried AS (
    SELECT m.request_id, m.url, m.filename, m.attempt AS attempts,
        coalesce(r.body, ''::BLOB) AS body,
        CASE WHEN r.http_status IS NULL THEN 'no_connection' WHEN r.wait_ms > 10000 THEN 'timeout'
            WHEN r.http_status BETWEEN 400 AND 599 THEN 'http_error' ELSE 'ok' END AS outcome
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM url_manifest) m
    LEFT JOIN url_responses r ON r.url = m.url AND r.attempt = m.attempt
    WHERE m.url IS NOT NULL AND m.filename <> ''
)
SELECT * FROM tried
WHERE outcome = 'ok' OR attempts = 3
QUALIFY attempts = min(attempts) OVER (PARTITION BY request_id)
