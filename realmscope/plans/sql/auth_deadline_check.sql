-- List every pass of every attempt that keeps the deadline, and pick each attempt's best.
WITH RECURSIVE steps AS (
    SELECT DISTINCT flow_id, ts, list_position(
        ['AS_REQ', 'AS_REP', 'TGS_REQ', 'TGS_REP', 'AP_REQ', 'AP_REP'], msg_type) AS step
    FROM auth_messages WHERE flow_id IS NOT NULL AND error_code IS NULL
), passes AS (
    SELECT flow_id, count(*) OVER (PARTITION BY flow_id) AS tries,
        row_number() OVER (PARTITION BY flow_id ORDER BY ts) AS best_try, ts AS started_at, step, ts
    FROM steps WHERE step = 1
    UNION
    SELECT p.flow_id, tries, best_try, started_at, s.step, s.ts
    FROM passes p JOIN steps s ON s.flow_id = p.flow_id AND s.step = p.step + 1
        AND s.ts BETWEEN p.ts AND started_at + INTERVAL 5 SECOND
)
SELECT flow_id, tries, best_try, started_at, step AS steps_reached,
    epoch_us(ts) - epoch_us(started_at) AS duration_us, step = 6 AS in_time
FROM passes
QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY step DESC, duration_us, started_at) = 1
