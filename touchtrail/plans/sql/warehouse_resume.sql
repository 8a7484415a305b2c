-- Control totals after a second run has finished what the first left at the journeys.
SELECT table_name, if(table_name IN ('customer_journeys', 'campaign_roi'), 2, 1)::BIGINT AS built_in_run,
       row_count, control_total
FROM {{warehouse_full_refresh}}
