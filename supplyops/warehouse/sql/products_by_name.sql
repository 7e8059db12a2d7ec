-- uses: dim_product
SELECT DISTINCT ON (product_name) product_name, product_key, category FROM dim_product ORDER BY product_id
