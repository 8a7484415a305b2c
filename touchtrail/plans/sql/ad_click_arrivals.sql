-- Each click with its cookie's first event in the next five minutes.
SELECT DISTINCT ON (impression_id) impression_id, campaign_id, impression_cost,
       CASE WHEN click.anonymous_id IS NULL OR click_timestamp IS NULL THEN 'untraceable'
            WHEN event_id IS NULL THEN 'lost'
            WHEN arrival.utm_campaign = ad_campaigns.utm_campaign THEN 'tagged'
            ELSE 'unconfirmed' END AS status,
       event_id, (epoch_us(event_timestamp) - epoch_us(click_timestamp)) / 1e6 AS seconds_to_arrival
FROM {{landing_ad_impressions}} AS click
LEFT JOIN ad_campaigns USING (campaign_id)
LEFT JOIN {{landing_web_events}} AS arrival
       ON arrival.anonymous_id = click.anonymous_id
      AND event_timestamp BETWEEN click_timestamp AND click_timestamp + to_minutes(5)
WHERE was_clicked
ORDER BY impression_id, event_timestamp, event_id
