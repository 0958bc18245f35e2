-- Raw records with the amount in whole cents, a real date and a real time; null where unreadable.
-- uses: raw_input
SELECT * REPLACE (
        amount::DOUBLE AS award_amount,
        CASE WHEN regexp_full_match(award_date, '\d{4}-\d\d?-\d\d?') AND award_date NOT LIKE '0000%'
            THEN try_cast(award_date AS DATE) END AS award_date,
        CASE WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN try_cast(ingestion_timestamp AS TIMESTAMP)
            WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN timezone('UTC', try_cast(ingestion_timestamp AS TIMESTAMPTZ)) END AS ingestion_timestamp
    ),
    (amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(award_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(award_amount) AS DECIMAL(18, 2)) END AS amount
    FROM raw_input
)
