SELECT uid, date_trunc('minute', real_time) AS minute_start, count(*) AS events, count(DISTINCT intag) AS pages,
       list(event_id ORDER BY real_time, event_id)[10] AS alert_event_id
FROM admitted_events
GROUP BY ALL
HAVING count(*) >= 10
