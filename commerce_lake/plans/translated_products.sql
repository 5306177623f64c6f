SELECT p.product_id, p.product_category_name, t.product_category_name_english, p.product_size_category
FROM clean_products p LEFT JOIN product_category_translation t ON p.product_category_name = t.product_category_name
