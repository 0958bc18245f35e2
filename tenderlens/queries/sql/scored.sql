-- The three rules, as windows over the awards themselves.
-- uses: scoring_input
SELECT *,
    window_cents / window_count / 100 AS agency_90day_avg,
    (cents * window_count > 3 * window_cents)::INT AS flag_award_spike,
    (vendor_agency_count >= 3)::INT AS flag_vendor_concentration,
    (2 * cents * vendor_count > 3 * vendor_cents)::INT AS flag_modification_inflation,
    flag_award_spike + flag_vendor_concentration + flag_modification_inflation AS anomaly_score
FROM (
    SELECT *,
        sum(cents) OVER quarter AS window_cents,
        count(*) OVER quarter AS window_count,
        sum(cents) OVER vendor AS vendor_cents,
        count(*) OVER vendor AS vendor_count,
        CASE WHEN vendor_name IS NULL THEN 0 ELSE count(DISTINCT agency_name) OVER vendor_week END
            AS vendor_agency_count
    FROM scoring_input
    WINDOW quarter AS (
            PARTITION BY run, agency_name ORDER BY award_date - DATE '1970-01-01'
            RANGE BETWEEN 90 PRECEDING AND CURRENT ROW
        ),
        vendor AS (PARTITION BY run, vendor_name),
        vendor_week AS (PARTITION BY run, vendor_name, week_start)
)
