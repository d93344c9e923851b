WITH outputs AS {{live_analytics_job}}
SELECT * FROM outputs
UNION ALL
SELECT * REPLACE ('metrics_topic' AS output_name) FROM outputs WHERE output_name = 'metrics'
