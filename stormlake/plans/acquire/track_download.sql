SELECT filename, octet_length(body) AS length, sha256(body) AS sha256
FROM last_attempts
WHERE outcome = 'ok'
QUALIFY request_id = max(request_id) OVER (PARTITION BY filename)
