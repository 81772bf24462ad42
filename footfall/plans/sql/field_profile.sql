SELECT name AS field_name, @kind(value) AS field_type, count(*) AS events,
       count(*) / (SELECT count(*) FROM topic_events) AS share,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       count(*) FILTER (field_type <> 'null') OVER (PARTITION BY name) > 1 AS type_conflict
FROM record_fields JOIN web_log_topic USING (record_id)
GROUP BY name, field_type
