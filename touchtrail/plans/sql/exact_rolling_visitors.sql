-- The distinct counts that rolling_visitors_approx estimates.
WITH visits AS (
    SELECT first_touch_campaign AS campaign, session_start::DATE AS visit_day, visitor_id
    FROM {{processed_sessions}}
    WHERE first_touch_campaign <> ''
)
SELECT campaign, report_day, count(*) FILTER (visit_day = report_day) AS sessions,
       count(DISTINCT visitor_id) FILTER (visit_day = report_day) AS visitors_1d,
       count(DISTINCT visitor_id) FILTER (visit_day > report_day - 7) AS visitors_7d,
       count(DISTINCT visitor_id) FILTER (visit_day > report_day - 28) AS visitors_28d
FROM (SELECT DISTINCT campaign, visit_day AS report_day FROM visits)
JOIN visits USING (campaign)
WHERE visit_day <= report_day
GROUP BY ALL
