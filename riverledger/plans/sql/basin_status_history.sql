SELECT flows.basin_id, month_start, q,
    1 + (q >= p10)::INT + (q >= p25)::INT + (q >= p75)::INT + (q >= p90)::INT AS status_class
FROM {basin_monthly_flow} flows
JOIN {build_basin_thresholds} limits ON limits.basin_id = flows.basin_id AND month_of_year = month(month_start)
