SELECT * FROM {river_month_means}
WHERE month_start IN (SELECT month_key::DATE FROM {month_readiness} WHERE verdict = 'due')
