-- Conversions per sequence of media, with repeats collapsed.
WITH steps AS (
    SELECT *, if(first_touch_medium <> '', first_touch_medium, '(none)') AS medium,
           lag(medium) OVER (PARTITION BY conversion_id ORDER BY k) AS earlier
    FROM {{weighted_touchpoints}}
), journeys AS (
    SELECT string_agg(medium, ' > ' ORDER BY k) FILTER (medium IS DISTINCT FROM earlier) AS path,
           any_value(conversion_value) AS amount, count(*) AS touches, arg_min(days, k) AS took
    FROM steps
    GROUP BY conversion_id
)
SELECT path, count(*) AS conversions, ifnull(sum(amount), 0) AS total_value,
       avg(touches) AS avg_touchpoints, avg(took) AS avg_days_to_convert
FROM journeys
GROUP BY ALL
