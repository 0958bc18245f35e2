-- uses: stream_ingest
SELECT * FROM stream_ingest
