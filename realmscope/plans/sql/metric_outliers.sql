-- Flag readings that lie far from their own process's usual level.
WITH readings AS (
    SELECT host_id, component, metric, ts, max(reading) AS reading FROM metric_samples
    WHERE metric <> 'up' AND isfinite(reading) GROUP BY ALL
), series AS (
    SELECT host_id, component, metric, median(reading) AS series_median, mad(reading) AS series_mad
    FROM readings GROUP BY ALL HAVING count(*) >= 12
)
SELECT *, (reading - series_median) / series_mad AS deviation
FROM readings JOIN series USING (host_id, component, metric)
WHERE series_mad > 0 AND abs(reading - series_median) > 6 * series_mad
