-- uses: publish_filter
SELECT fetch_id, result_index, if(agency_name != '', agency_name, 'default') AS partition_key,
    * EXCLUDE (fetch_id, result_index)
FROM publish_filter
