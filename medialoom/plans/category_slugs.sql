-- Storage slug of each distinct requested category path.
SELECT DISTINCT seed_value AS catpath, replace(regexp_replace(seed_value, '^/+', ''), '/', '_') AS slug
FROM crawl_seeds WHERE seed_list = 'categories'
