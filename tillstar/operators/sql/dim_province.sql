SELECT * FROM dim_province
