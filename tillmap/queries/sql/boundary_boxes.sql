-- uses: boundary_segments
SELECT layer, row_id, min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north,
       count(*) AS positions
FROM boundary_segments GROUP BY ALL
