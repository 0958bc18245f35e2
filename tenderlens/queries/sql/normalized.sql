-- uses: feed_elements
SELECT fetch_id, result_index,
    if(json_exists(award, 'Award ID'), award ->> 'Award ID', '') AS contract_id,
    if(json_exists(award, 'Recipient Name'), award ->> 'Recipient Name', '') AS vendor_name,
    if((award ->> 'Award Amount') != '', amount, 0) AS award_amount,
    if(json_exists(award, 'Awarding Agency'), award ->> 'Awarding Agency', '') AS agency_name,
    dates[chosen] AS award_date,
    if(json_exists(award, 'Contract Award Type'), award ->> 'Contract Award Type', '') AS contract_type,
    if(json_exists(award, 'NAICS Code'), coalesce(award ->> 'NAICS Code', 'None'), '') AS naics_code,
    strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS ingestion_timestamp,
    'awards.example' AS source,
    ['award_date', 'performance_start', 'action_date', 'fetch_day'][chosen] AS date_source
FROM (
    SELECT *,
        [award ->> 'Award Date', award ->> 'period_of_performance_start_date', award ->> 'action_date',
            strftime(fetched_at, '%Y-%m-%d')] AS dates,
        list_position([day != '' FOR day IN dates], true) AS chosen
    FROM feed_elements
    WHERE json_type(award) = 'OBJECT'
)
