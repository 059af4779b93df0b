WITH booked AS (
    SELECT legal_entity, status, value, changed_at, date_diff('month', min(changed_at) OVER (), changed_at) AS month
    FROM ${bookings}
    WHERE status IN ('ARAP', 'ACCR')
),
zeros AS (
    SELECT *, unnest(range((SELECT max(month) + 1 FROM booked))) AS month, 0 AS value
    FROM (SELECT DISTINCT legal_entity, status FROM booked)
),
series AS (
    SELECT legal_entity, status, month, sum(value) AS total
    FROM (SELECT * FROM booked UNION ALL BY NAME SELECT * FROM zeros)
    GROUP BY legal_entity, status, month
)
SELECT legal_entity, status,
       (SELECT date_trunc('month', max(changed_at)) + INTERVAL 1 MONTH FROM booked)::DATE AS forecast_month,
       if(count(*) = 1, 0, regr_slope(total, month)) AS monthly_slope,
       avg(total) + monthly_slope * (count(*) - avg(month)) AS forecast_value
FROM series
GROUP BY legal_entity, status
