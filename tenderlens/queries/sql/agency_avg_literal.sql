-- uses: cleaned
SELECT agency_name, count(*) AS award_count, avg(amount) AS agency_alltime_avg,
    ((3 * sum(cents) // count(*))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) AS spike_limit
FROM cleaned
GROUP BY ALL
