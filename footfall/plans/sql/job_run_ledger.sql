SELECT request_id, job, started_at, ended_at,
       CASE WHEN ended_by IS NULL THEN 'running' WHEN ended_by LIKE '%/start' THEN 'replaced' ELSE 'stopped' END AS end_reason,
       (SELECT count(*) FROM web_log_topic
        WHERE arrived_at >= started_at AND (ended_at IS NULL OR arrived_at < ended_at)) AS records,
       CASE WHEN job = 'exit' THEN ['exit_sink_connector']
            WHEN criterion = 'gender' THEN ['branch_gender_female_sink_connector', 'branch_gender_male_sink_connector']
            WHEN threshold IS NOT NULL THEN ['branch_price_above_' || criterion_value || '_sink_connector',
                                             'branch_price_below_' || criterion_value || '_sink_connector']
            ELSE [] END AS sink_names
FROM runs
