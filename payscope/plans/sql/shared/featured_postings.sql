-- Every posting with its features, copies included.
SELECT * FROM featured_rows WHERE delivery_id IS NULL
