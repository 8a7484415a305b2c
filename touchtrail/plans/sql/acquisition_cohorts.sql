-- Weekly cohorts by acquiring medium.
WITH visits AS (
    SELECT *, date_trunc('week', session_start)::DATE AS monday FROM {{credited_sessions}}
), members AS (
    SELECT visitor_id, monday AS cohort_week, first_touch_medium AS medium,
           count(*) OVER (PARTITION BY monday, first_touch_medium) AS cohort_visitors
    FROM visits
    WHERE session_number = 1 AND visitor_id IS NOT NULL
), weeks AS (
    SELECT cohort_week, medium, (monday - cohort_week) // 7 AS week_offset, cohort_visitors,
           count(DISTINCT visitor_id) AS active_visitors, count(*) AS sessions,
           active_visitors / cohort_visitors AS retention, ifnull(sum(credit), 0) AS linear_revenue
    FROM visits JOIN members USING (visitor_id)
    GROUP BY 1, 2, 3, 4
)
SELECT *, sum(linear_revenue) OVER (PARTITION BY cohort_week, medium ORDER BY week_offset) / cohort_visitors
           AS cumulative_revenue_per_visitor
FROM weeks
