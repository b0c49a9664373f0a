SELECT CAST(channel_key AS INTEGER) AS channel_key, CAST(channel_id AS BIGINT) AS channel_id, code, name FROM dim_channel
