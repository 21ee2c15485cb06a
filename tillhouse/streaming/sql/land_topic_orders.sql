-- uses: landed_deliveries
SELECT * EXCLUDE (feed, arrived_at), strftime(arrived_at, '%Y') AS year,
       strftime(arrived_at, '%m') AS month, strftime(arrived_at, '%d') AS day
FROM landed_deliveries
WHERE feed = 'topic'
