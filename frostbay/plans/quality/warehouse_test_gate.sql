WITH failing(test_name, plant_id) AS (
    SELECT 'telemetry_range_check', plant_id FROM ${telemetry_range_check}
    UNION ALL SELECT 'telemetry_hour_completeness', plant_id FROM ${telemetry_hour_completeness}
        WHERE NOT is_complete
    UNION ALL SELECT 'allowed_values_check', plant_id FROM ${allowed_values_check}
    UNION ALL SELECT 'duplicate_key_check', plant_id FROM ${duplicate_key_check}
    UNION ALL SELECT 'batch_time_order_check', plant_id FROM ${batch_time_order_check}
    UNION ALL SELECT 'ledger_mass_balance', plant_id
        FROM ${ledger_mass_balance} WHERE NOT is_balanced
), expected AS (
    SELECT plant_id, unnest(['telemetry_range_check', 'telemetry_hour_completeness',
        'allowed_values_check', 'duplicate_key_check', 'batch_time_order_check',
        'ledger_mass_balance']) AS test_name
    FROM (SELECT plant_id FROM ${raw_rows} UNION SELECT plant_id FROM run_state)
)
SELECT test_name, plant_id, count(failing.plant_id) AS failures, failures = 0 AS passed
FROM expected LEFT JOIN failing USING (test_name, plant_id)
GROUP BY test_name, plant_id
