-- Today's journeys against those of a week ago.
SELECT conversion_id,
       CASE WHEN before.contents IS NULL THEN 'inserted'
            WHEN after.contents IS NULL THEN 'deleted'
            WHEN before.contents IS DISTINCT FROM after.contents THEN 'updated'
            ELSE 'unchanged' END AS change,
       ifnull(before.touchpoints, 0) AS touchpoints_before, ifnull(after.touchpoints, 0) AS touchpoints_after,
       before.ad_cost AS ad_cost_before, after.ad_cost AS ad_cost_after,
       before.amount AS value_before, after.amount AS value_after
FROM {{journey_contents known_on=2024-05-19}} AS before
FULL JOIN {{journey_contents}} AS after USING (conversion_id)
