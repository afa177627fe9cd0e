-- The saved values with the time that their token names, if it names one.
SELECT vpu, site, state_token, ordinal, if(isnan(q), NULL, q::DOUBLE) AS q,
    if(regexp_full_match(state_token, '[0-9]{12}'), try_strptime(state_token, '%Y%m%d%H%M'), NULL) AS state_time
FROM channel_states
