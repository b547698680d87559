-- uses: suburb_geography, stream_dominant_franchise
SELECT g.*, coalesce(franchise, 'NONE') AS franchise
FROM suburb_geography g LEFT JOIN stream_dominant_franchise USING (postcode)
