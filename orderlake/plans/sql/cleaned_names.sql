-- Every city and category with its cleaned form. DuckDB has no NFKD, so the compatibility
-- characters of Latin text are replaced by hand.
WITH names AS (
    SELECT geolocation_city AS raw_name FROM shop_geolocation
    UNION SELECT customer_city FROM shop_customers
    UNION SELECT seller_city FROM shop_sellers
    UNION SELECT product_category_name FROM shop_products
), decomposed AS (
    SELECT raw_name,
        strip_accents(replace(translate(lower(raw_name), 'ªº¹²³´¨¸¯' || chr(160), 'ao123     '), 'ﬁ', 'fi')) AS name
    FROM names
    WHERE raw_name IS NOT NULL
), spaced AS (
    SELECT raw_name, translate(regexp_replace(name, '[^\x00-\x7f]', '', 'g'), '/,-', '   ') AS name FROM decomposed
), cleaned AS (
    SELECT raw_name, trim(regexp_replace(regexp_replace(name, '\s+', ' ', 'g'), '( [a-z][a-z])+$', '')) AS clean_name
    FROM spaced
)
SELECT raw_name, clean_name,
    coalesce(array_to_string([upper(run[1]) || run[2:]
        FOR run IN regexp_extract_all(clean_name, '[A-Za-z]+|[^A-Za-z]+')], ''), '') AS title_name
FROM cleaned
