SELECT max(step_time) FROM hourly_discharge
