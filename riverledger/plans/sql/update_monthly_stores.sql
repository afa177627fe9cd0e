SELECT river_id, month_start, q FROM {stream_monthly_close}
