-- Postings of the moderated catalog: one row per product, field and term.
WITH blocked AS (
  SELECT DISTINCT unnest(product_id) AS pid FROM stop_list
), docs AS (
  SELECT product_id, arg_max_null(name, (updated_at, source_file)) AS name,
         arg_max_null(description, (updated_at, source_file)) AS description,
         arg_max_null(tags, (updated_at, source_file)) AS tags
  FROM catalog WHERE product_id IS NOT NULL GROUP BY product_id
), moderated AS (
  SELECT * FROM docs WHERE product_id NOT IN (SELECT pid FROM blocked WHERE pid IS NOT NULL)
), bags AS (
  SELECT product_id, 'name' AS field, regexp_extract_all(lower(name), '[\p{L}\p{N}_]+(?:[.''][\p{L}\p{N}_]+)*') AS toks FROM moderated
  UNION ALL
  SELECT product_id, 'description', regexp_extract_all(lower(description), '[\p{L}\p{N}_]+(?:[.''][\p{L}\p{N}_]+)*') FROM moderated
  UNION ALL
  SELECT product_id, 'tags', flatten(list_transform(tags, lambda t: coalesce(regexp_extract_all(lower(t), '[\p{L}\p{N}_]+(?:[.''][\p{L}\p{N}_]+)*'), []))) FROM moderated
), terms AS (
  SELECT product_id, field, len(toks) AS dl, unnest(toks) AS term FROM bags WHERE toks IS NOT NULL AND len(toks) > 0
)
SELECT product_id, field, term, count(*)::INTEGER AS tf, any_value(dl)::INTEGER AS dl
FROM terms GROUP BY product_id, field, term
