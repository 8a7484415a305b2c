-- Moves between neighbouring states of all paths.
SELECT from_state, to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS probability
FROM (
    SELECT unnest(['start'] || states) AS from_state, unnest(states || [outcome]) AS to_state
    FROM {{channel_paths}}
)
GROUP BY from_state, to_state
