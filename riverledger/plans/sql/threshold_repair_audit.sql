SELECT *, (raw_p25 <= raw_p10)::INT + (raw_p75 <= p25)::INT + (raw_p90 <= p75)::INT AS repaired_count
FROM {basin_quantiles}
WHERE repaired_count > 0
