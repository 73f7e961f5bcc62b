SELECT * FROM ${inventory_low_stock}
