SELECT cart.event_id AS cart_event_id, cart.uid, cart.real_time AS cart_time, cart.price,
       first(bought.event_id ORDER BY bought.ms, bought.event_id) AS purchase_event_id, min(bought.ms - cart.ms) AS wait_ms
FROM (SELECT * FROM admitted_events WHERE t = 'cart' AND price >= 50000) AS cart
LEFT JOIN (SELECT * FROM admitted_events WHERE t = 'purchase') AS bought
  ON bought.uid = cart.uid AND bought.ms > cart.ms AND bought.ms <= cart.ms + 1800000
GROUP BY ALL
