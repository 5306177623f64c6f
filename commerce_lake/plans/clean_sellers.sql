SELECT * FROM clean_sellers
