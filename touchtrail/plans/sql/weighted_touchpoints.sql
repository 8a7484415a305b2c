-- Touchpoints with their session, their place k of n, and the share that each model gives them.
WITH placed AS (
    SELECT sale.conversion_id, sale.conversion_timestamp, sale.conversion_value, visit.*,
           (epoch_us(sale.conversion_timestamp) - epoch_us(visit.session_start)) / 1e6 / 86400 AS days,
           row_number() OVER (journey ORDER BY visit.session_start, visit.session_id) AS k,
           count(*) OVER journey AS n
    FROM {{touchpoint_pairs}} AS pair
    JOIN {{landing_conversions}} AS sale USING (conversion_id)
    JOIN {{sessions_with_entry}} AS visit USING (session_id)
    WINDOW journey AS (PARTITION BY sale.conversion_id)
)
SELECT *,
       (k = 1)::DOUBLE AS first_touch,
       (k = n)::DOUBLE AS last_touch,
       1 / n AS linear,
       exp(-days / 10) / sum(exp(-days / 10)) OVER (PARTITION BY conversion_id) AS time_decay,
       if(n = 1, 1, if(k IN (1, n), 0.4, 0.2 / (n - 2)))::DOUBLE AS position_based
FROM placed
