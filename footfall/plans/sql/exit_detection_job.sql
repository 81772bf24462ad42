SELECT record_id, uid, event_time, exit_at, msg_value FROM topic_exits
