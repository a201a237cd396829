-- Stored objects that hold bytes.
SELECT dest, size FROM stored_objects WHERE size > 0
