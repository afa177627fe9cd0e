SELECT basin_id, month_of_year, raw_p10 AS p10, p25, p75, p90 FROM {basin_quantiles}
