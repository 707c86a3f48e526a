-- latest listing versions
WITH w AS (
  SELECT listing_id, max(scraped_at) AS last, count(*)::BIGINT AS seen_rows,
         count(DISTINCT scraped_at)::BIGINT AS versions, min(scraped_at) AS first_scraped_at
  FROM car_listings GROUP BY listing_id
)
SELECT DISTINCT ON (c.listing_id) c.*, w.seen_rows, w.versions, w.first_scraped_at
FROM car_listings c JOIN w ON c.listing_id = w.listing_id AND c.scraped_at = w.last
