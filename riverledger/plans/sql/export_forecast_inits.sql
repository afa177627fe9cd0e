SELECT river_id, vpu, strftime({last_stored_hour}, '%Y%m%d00') AS init_label, try_cast(river_id AS INT) AS rivid,
    {last_stored_hour} AS valid_time, 0 AS time_s, if(q < 0, 0, q) AS qout, 0::DOUBLE AS lat, 0::DOUBLE AS lon
FROM {starting_flows}
WHERE site IS NOT NULL
