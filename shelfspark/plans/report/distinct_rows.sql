SELECT DISTINCT * FROM inventory
