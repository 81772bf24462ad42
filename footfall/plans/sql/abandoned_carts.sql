WITH visits AS (
    SELECT uid, max(real_time) AS left_at,
           max(place) FILTER (t = 'cart') AS place, max(place) FILTER (t = 'purchase') AS purchase_place
    FROM session_events
    GROUP BY uid, session_no
)
SELECT cart.event_id AS cart_event_id, uid, cart.price, left_at,
       (SELECT arg_min(bought.event_id, bought.place) FROM session_events AS bought
        WHERE bought.uid = visits.uid AND bought.t = 'purchase'
          AND bought.real_time > left_at AND bought.real_time <= left_at + INTERVAL 24 HOUR) AS recovery_event_id
FROM visits JOIN session_events AS cart USING (uid, place)
WHERE purchase_place IS NULL OR purchase_place < place
