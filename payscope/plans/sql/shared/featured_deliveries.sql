-- Every delivery with its features.
SELECT * FROM featured_rows WHERE delivery_id IS NOT NULL
