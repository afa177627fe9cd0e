-- The saved values that are stamped with the last stored hour.
SELECT vpu, site, ordinal, if(isnan(q), NULL, q::DOUBLE) AS q
FROM channel_states
WHERE site IN ('local', 'published') AND state_token = strftime({last_stored_hour}, '%Y%m%d%H%M')
