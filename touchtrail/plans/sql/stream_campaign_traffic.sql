-- Each tagged event counted in the four one-hour windows that hold it.
SELECT time_bucket(to_minutes(15), event_timestamp) - to_minutes(back) AS window_start, utm_campaign,
       count(*) AS events, count(*) FILTER (event_type = 'form_submit') AS form_submits,
       count(DISTINCT ifnull(user_id, anonymous_id)) AS visitors
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {{landing_web_events}} WHERE utm_campaign <> '')
GROUP BY ALL
