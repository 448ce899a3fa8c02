WITH urls AS (
    SELECT DISTINCT url, attempts, outcome, if(outcome = 'ok', octet_length(body), 0) AS bytes
    FROM last_attempts
)
SELECT lower(regexp_extract(url, '^[A-Za-z]+://(?:[^/?#@]*@)?([^/?#]*)', 1)) AS host,
    count(*) AS url_count,
    count(*) FILTER (outcome = 'ok') AS ok_count,
    count(*) FILTER (outcome = 'http_error') AS http_error_count,
    count(*) FILTER (outcome = 'timeout') AS timeout_count,
    count(*) FILTER (outcome = 'no_connection') AS no_connection_count,
    avg(attempts) AS mean_attempts,
    sum(bytes)::BIGINT AS fetched_bytes
FROM urls
GROUP BY host
