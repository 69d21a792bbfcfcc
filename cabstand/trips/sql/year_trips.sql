-- The records that came in the files of 2024.
SELECT * FROM taxi_trips WHERE source_file GLOB 'yellow_tripdata_2024-*.parquet'
