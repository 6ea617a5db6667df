-- Every principal's number of KDC requests, to hold the estimated heavy requesters against.
SELECT principal, count(*) AS requests
FROM auth_messages WHERE msg_type IN ('AS_REQ', 'TGS_REQ') AND principal IS NOT NULL GROUP BY ALL
