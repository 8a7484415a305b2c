-- The five entry keywords of each campaign that close the most revenue.
WITH closings AS (
    SELECT session_id, count(*) AS closed, sum(conversion_value) AS amount
    FROM {{weighted_touchpoints}}
    WHERE k = n
    GROUP BY ALL
), keywords AS (
    SELECT first_touch_campaign AS campaign_name, entry_keyword AS keyword, count(*) AS sessions,
           ifnull(sum(closed), 0)::BIGINT AS conversions, ifnull(sum(amount), 0) AS last_touch_revenue
    FROM {{sessions_with_entry}} LEFT JOIN closings USING (session_id)
    WHERE first_touch_campaign <> '' AND entry_keyword <> ''
    GROUP BY ALL
)
SELECT campaign_name, row_number() OVER best_first AS keyword_rank, * EXCLUDE (campaign_name)
FROM keywords
WINDOW best_first AS (PARTITION BY campaign_name ORDER BY last_touch_revenue DESC, sessions DESC, keyword)
QUALIFY keyword_rank <= 5
