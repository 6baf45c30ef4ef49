-- Share of account rows passing each of the seven account rules.
SELECT count(*) AS record_count,
    coalesce(avg(CASE WHEN coalesce(status, 'unknown') = 'active' THEN 1.0 ELSE 0.0 END), 0.0) AS status_active_ratio,
    coalesce(avg(CASE WHEN created_date >= DATE '${as_of}' - 30 THEN 1.0 ELSE 0.0 END), 0.0) AS created_recent_ratio,
    coalesce(avg(CASE WHEN coalesce(amount, 0) > 1000 THEN 1.0 ELSE 0.0 END), 0.0) AS amount_above_ratio,
    coalesce(avg(CASE WHEN coalesce(is_verified, false) THEN 1.0 ELSE 0.0 END), 0.0) AS verified_ratio,
    coalesce(avg(CASE WHEN coalesce(category, 'unknown') IN ('A', 'B', 'C') THEN 1.0 ELSE 0.0 END), 0.0) AS category_in_set_ratio,
    coalesce(avg(CASE WHEN coalesce(updated_date, DATE '${as_of}') = DATE '${as_of}' THEN 1.0 ELSE 0.0 END), 0.0) AS updated_today_ratio,
    coalesce(avg(CASE WHEN coalesce(age, 0) BETWEEN 18 AND 65 THEN 1.0 ELSE 0.0 END), 0.0) AS age_in_range_ratio
FROM member_accounts
