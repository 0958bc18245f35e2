-- The raw layer as a run saw it before the latest load, and as a second run sees it afterwards.
SELECT *, unnest(if(landed_on < DATE '2026-06-01', [1, 2], [2])) AS run FROM raw_awards
