-- Each campaign on each day of retention, with seven-day totals.
WITH visits AS (
    SELECT first_touch_campaign AS campaign_name, session_start::DATE AS report_day, count(*) AS started
    FROM {{processed_sessions}}
    WHERE first_touch_campaign <> ''
    GROUP BY ALL
), sales AS (
    SELECT touchpoint_campaign AS campaign_name, conversion_timestamp::DATE AS report_day,
           sum(ad_cost_at_touchpoint) AS cost, sum(linear_attribution_value) AS revenue
    FROM {{customer_journeys}}
    GROUP BY ALL
), calendar AS (
    SELECT campaign_name,
           unnest(generate_series(DATE '$cutoff', DATE '$as_of', INTERVAL 1 DAY))::DATE AS report_day
    FROM (SELECT DISTINCT campaign_name FROM visits)
)
SELECT campaign_name, report_day, ifnull(started, 0) AS sessions, ifnull(cost, 0) AS ad_spend,
       ifnull(revenue, 0) AS linear_revenue,
       sum(ad_spend) OVER seven_days AS ad_spend_7d, sum(linear_revenue) OVER seven_days AS linear_revenue_7d,
       if(ad_spend_7d > 0, linear_revenue_7d / ad_spend_7d, NULL) AS roas_7d
FROM calendar
LEFT JOIN visits USING (campaign_name, report_day)
LEFT JOIN sales USING (campaign_name, report_day)
WINDOW seven_days AS (PARTITION BY campaign_name ORDER BY report_day ROWS 6 PRECEDING)
