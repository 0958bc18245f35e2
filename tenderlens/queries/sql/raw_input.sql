-- The raw records that cleaning and scoring start from. Each run is scored on its own.
SELECT *, 1 AS run FROM raw_awards
