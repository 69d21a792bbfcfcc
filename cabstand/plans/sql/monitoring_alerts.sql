WITH flagged AS (
    SELECT 'rule_failures' AS "check", rule_name AS subject, arrival_date AS date, 'fail_pct' AS measure,
        fail_pct AS value, checked_records AS row_count
    FROM quality_alerts WHERE alert
    UNION ALL
    SELECT 'vendor_prices', vendorid::VARCHAR, pickup_date, 'markup_pct', markup_pct, trip_count
    FROM vendor_overcharges WHERE alert
    UNION ALL
    SELECT 'daily_errors', 'fare formula', pickup_date, 'rmse', rmse, row_count
    FROM daily_model_metrics WHERE alert
    UNION ALL
    SELECT 'feature_drift', feature, week_start, 'psi', psi, row_count
    FROM feature_drift WHERE drifted
    UNION ALL
    SELECT 'error_drift', 'fare formula', week_start, 'ks_statistic', ks_statistic, row_count
    FROM error_drift WHERE drifted
)
SELECT *, row_count < 200 AS low_support FROM flagged
