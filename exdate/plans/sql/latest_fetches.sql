SELECT * FROM feed_fetches
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
