-- Conversions per pair of an earlier medium and the closing one.
WITH touches AS {{weighted_touchpoints}},
closings AS (
    SELECT conversion_id, conversion_value, first_touch_medium AS closing_medium,
           count(*) OVER (PARTITION BY first_touch_medium) AS closed
    FROM touches
    WHERE k = n
), assists AS (
    SELECT conversion_id, first_touch_medium AS assisting_medium, count(*) AS times
    FROM touches
    WHERE k < n
    GROUP BY ALL
)
SELECT assisting_medium, closing_medium, count(*) AS conversions,
       ifnull(sum(conversion_value), 0) AS assisted_value, sum(times)::BIGINT AS assisting_touchpoints,
       count(*) / any_value(closed) AS share_of_closed
FROM assists
JOIN closings USING (conversion_id)
GROUP BY ALL
