-- Each identifier with all that it can reach through links.
WITH RECURSIVE seen AS (
    SELECT anonymous_id, user_id FROM {{landing_web_events}}
    UNION
    SELECT anonymous_id, user_id FROM {{landing_conversions}}
), links (a, b) AS (
    SELECT anonymous_id, user_id FROM seen UNION SELECT user_id, anonymous_id FROM seen
), reachable (identifier, other) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT identifier, b FROM reachable JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT identifier, bool_or(other = identifier AND user_id IS NOT NULL) AS is_user, min(other) AS person_id,
       count(*) AS person_identifiers, count(user_id) AS person_users
FROM reachable
LEFT JOIN (SELECT DISTINCT user_id FROM seen) ON user_id = other
GROUP BY ALL
