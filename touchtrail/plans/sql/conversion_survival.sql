-- Kaplan-Meier curves by acquiring medium.
WITH first_sales AS (
    SELECT visitor_id, min(conversion_timestamp) AS sold_at FROM {{touchpoint_pairs}} GROUP BY ALL
), exits AS (
    SELECT first_touch_medium AS medium,
           greatest((epoch_us(ifnull(sold_at, DATE '$as_of' + 1)) - epoch_us(session_start)) // 86400000000, 0)
               AS elapsed_days,
           count(sold_at) AS converted, count(*) - count(sold_at) AS censored
    FROM {{processed_sessions}} LEFT JOIN first_sales USING (visitor_id)
    WHERE session_number = 1 AND visitor_id IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT medium, elapsed_days,
           (sum(converted + censored) OVER (PARTITION BY medium ORDER BY elapsed_days DESC))::BIGINT AS at_risk,
           converted, censored
    FROM exits
)
SELECT *, product(1 - converted / at_risk) OVER (PARTITION BY medium ORDER BY elapsed_days) AS survival
FROM risks
