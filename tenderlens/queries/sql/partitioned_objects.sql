-- The raw objects that lie in partition folders. The record is the body if that is a JSON object.
SELECT *,
    unnest(regexp_extract(object_key, 'year=(\d+)/month=(\d+)/day=(\d+)/shard=([^/]+)',
        ['year', 'month', 'day', 'shard'])),
    if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS record
FROM raw_objects
WHERE regexp_full_match(object_key, 'year=\d{4}/month=\d\d/day=\d\d/shard=[^/]+/[^/]+')
