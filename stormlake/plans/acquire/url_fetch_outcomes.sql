SELECT request_id, coalesce(attempts, 0) AS attempts, coalesce(outcome, 'invalid') AS outcome,
    CASE WHEN outcome = 'ok' THEN octet_length(body) END AS length
FROM url_manifest
LEFT JOIN last_attempts USING (request_id)
