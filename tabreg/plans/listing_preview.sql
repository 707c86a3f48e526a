-- listing preview
SELECT row_number() OVER (ORDER BY scraped_at, listing_id)::INT AS rank, *
FROM (SELECT * FROM car_listings ORDER BY scraped_at, listing_id LIMIT 5)
