-- Trusted lines that sold something at a price.
SELECT * EXCLUDE (loaded_at) REPLACE (if(qty = 0, 1, qty) AS qty), move AS quantity
FROM padded_movement
WHERE ok = 1 AND move > 0 AND price > 0
