SELECT uid, coalesce(latest.msg_value, saved.msg_value) AS msg_value,
       latest.uid IS NOT NULL OR saved.exit_pending AS exit_pending,
       CASE WHEN saved.uid IS NULL THEN 'inserted' WHEN latest.uid IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM saved_user_state AS saved
FULL JOIN (
    SELECT uid, msg_value FROM topic_events WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY arrived_at DESC, record_id DESC) = 1
) AS latest USING (uid)
