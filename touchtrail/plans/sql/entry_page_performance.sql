-- Sessions by the page that they begin on.
SELECT regexp_extract(entry_url, '^[^?#]*') AS entry_page, count(*) AS sessions,
       count(DISTINCT visitor_id) AS visitors, avg((event_count = 1)::INT) AS bounce_rate,
       count(*) FILTER (engagement_level = 'high') AS high_engagement_sessions,
       count(journeys) AS converting_sessions, ifnull(sum(credit), 0) AS linear_revenue
FROM {{credited_sessions}}
GROUP BY ALL
