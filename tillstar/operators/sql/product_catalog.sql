SELECT product_key, name, category, family, list_price FROM dim_product
