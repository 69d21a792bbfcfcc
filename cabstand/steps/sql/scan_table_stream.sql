SELECT 'silver_taxi_features' AS dataset, rule_name, passed_records, failed_records
FROM quality_report
