-- Available TSV sources with no stored object of the same key.
SELECT h.url, h.dest, h.size
FROM remote_heads h
WHERE h.dest LIKE 'titles/datasets/%' AND h.http_status = 200
  AND NOT EXISTS (SELECT 1 FROM stored_objects s WHERE s.dest = h.dest)
