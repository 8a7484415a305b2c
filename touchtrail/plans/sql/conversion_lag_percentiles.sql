-- Exact percentiles, picked from the sorted values of each group.
WITH sorted AS (
    SELECT conversion_type, first_touch_medium AS first_medium, count(*) AS conversions,
           (50 * count(*) + 99) // 100 AS p50, (90 * count(*) + 99) // 100 AS p90,
           list(days ORDER BY days) AS waits, list(n ORDER BY n) AS lengths
    FROM {{weighted_touchpoints}} JOIN {{landing_conversions}} USING (conversion_id)
    WHERE k = 1
    GROUP BY ALL
)
SELECT conversion_type, first_medium, conversions,
       list_avg(waits) AS mean_days, waits[p50] AS p50_days, waits[p90] AS p90_days,
       list_avg(lengths) AS mean_touchpoints, lengths[p50] AS p50_touchpoints, lengths[p90] AS p90_touchpoints
FROM sorted
