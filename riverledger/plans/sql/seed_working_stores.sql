SELECT * FROM {published_values} WHERE time_chunk != 0
