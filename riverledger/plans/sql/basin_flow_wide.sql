PIVOT (SELECT basin_id, year(month_start)::INT AS flow_year, strftime(month_start, 'q_%m') AS heading, q FROM {basin_monthly_flow})
ON heading IN ('q_01', 'q_02', 'q_03', 'q_04', 'q_05', 'q_06', 'q_07', 'q_08', 'q_09', 'q_10', 'q_11', 'q_12')
USING max(q)
