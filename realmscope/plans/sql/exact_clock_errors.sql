-- Every absolute clock error per server and day, sorted, to hold the estimated quantiles against.
SELECT server, ts::DATE AS day, list_sort(list(abs(epoch_us(client_ts) - epoch_us(ts)))) AS errors
FROM auth_messages WHERE client_ts IS NOT NULL GROUP BY ALL
