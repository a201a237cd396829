-- Available page-view files not stored whole: missing, or stored with another size.
SELECT h.url, h.dest, h.size,
       CASE WHEN NOT EXISTS (SELECT 1 FROM stored_objects s WHERE s.dest = h.dest) THEN 'missing' ELSE 'incomplete' END AS state
FROM remote_heads h
WHERE h.dest LIKE 'dump/pageviews/%' AND h.http_status = 200
  AND NOT EXISTS (SELECT 1 FROM stored_objects s WHERE s.dest = h.dest AND s.size IS NOT DISTINCT FROM h.size)
