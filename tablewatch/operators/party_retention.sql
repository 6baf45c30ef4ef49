-- Parties by the week of their first event, and how many of them are active in each later week.
WITH active AS (
    SELECT DISTINCT party_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM activity_log
    WHERE party_id IS NOT NULL AND event_ts >= DATE '${start_date}' AND event_ts < DATE '${end_date}' + 1
), cohorts AS (SELECT party_id, min(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1),
grid AS (
    SELECT cohort_week, cohort_size, unnest(range(0, date_diff('day', cohort_week, CAST(date_trunc('week', DATE '${end_date}') AS DATE)) // 7 + 1)) AS week_offset
    FROM sizes
), returned AS (
    SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS week_offset, count(*) AS n FROM active JOIN cohorts USING (party_id) GROUP BY 1, 2
)
SELECT cohort_week, CAST(week_offset AS INT) AS week_offset, cohort_size, coalesce(n, 0) AS active_parties, coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN returned USING (cohort_week, week_offset)
