-- Compute order-independent checksums of the trail, to compare it across systems.
WITH texts AS (
    SELECT ts::DATE AS day, server, array_to_string([
        coalesce(strlen(field) || ':' || field, '-')
        FOR field IN [message_id::VARCHAR, epoch_us(ts)::VARCHAR, flow_id::VARCHAR, msg_type,
        principal,
            service, host_id::VARCHAR, error_code]], '') AS text
    FROM auth_messages
)
SELECT day, server, count(*) AS row_count,
    (sum(('0x' || left(md5(text), 8))::BIGINT) % (1::BIGINT << 61))::BIGINT AS fingerprint
FROM texts GROUP BY day, server
