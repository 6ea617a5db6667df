-- Detect logins at which a principal fell back to a weaker cipher generation.
WITH trail AS (SELECT DISTINCT * FROM auth_messages),
    generations(strength, generation, pattern) AS (
    VALUES (1, 'DES', '^des-'), (2, '3DES', '^des3'), (3, 'RC4', '^(rc4|arcfour)'),
    (4, 'AES', '^aes')
)
SELECT message_id, principal, host_id, ts, lag(message_id) OVER logins AS previous_id,
    lag(generation) OVER logins AS from_generation, generation AS to_generation
FROM trail JOIN generations ON regexp_matches(lower(enctype), pattern)
WHERE msg_type = 'AS_REP' AND error_code IS NULL AND principal IS NOT NULL
WINDOW logins AS (PARTITION BY principal ORDER BY ts, message_id)
QUALIFY strength < lag(strength) OVER logins
