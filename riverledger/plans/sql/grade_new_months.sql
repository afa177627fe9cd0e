SELECT basin_id, month_start, q, status_class
FROM {stream_basin_status}
WHERE month_start IN (SELECT month_key::DATE FROM {month_readiness} WHERE verdict = 'due')
