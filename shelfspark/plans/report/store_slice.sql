SELECT * FROM inventory WHERE store_id = 12
