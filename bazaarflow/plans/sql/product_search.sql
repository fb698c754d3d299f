-- Top ten products per distinct logged query by BM25 over name, description and tags.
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
), postings AS (
  SELECT product_id, field, term, count(*) AS tf, any_value(dl) AS dl FROM terms GROUP BY product_id, field, term
), stats AS (
  SELECT field, count(*) AS n_docs, avg(dl) AS avgdl FROM (SELECT DISTINCT product_id, field, dl FROM postings) GROUP BY field
), dfs AS (
  SELECT field, term, count(*) AS df FROM postings GROUP BY field, term
), queries AS (
  SELECT DISTINCT query FROM search_log WHERE query IS NOT NULL
), qterms AS (
  SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}_]+(?:[.''][\p{L}\p{N}_]+)*')) AS term FROM queries
), per_field AS (
  SELECT q.query, p.product_id, p.field,
         (CASE p.field WHEN 'name' THEN 3 WHEN 'description' THEN 1 WHEN 'tags' THEN 1 END) * sum(ln(1 + (s.n_docs - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl))) AS s
  FROM qterms q JOIN postings p ON p.term = q.term AND p.field IN ('name', 'description', 'tags')
  JOIN dfs d ON d.field = p.field AND d.term = p.term JOIN stats s ON s.field = p.field
  GROUP BY q.query, p.product_id, p.field
), scored AS (
  SELECT query, product_id, round(max(s), 6) AS score FROM per_field GROUP BY query, product_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, product_id) AS position FROM scored
)
SELECT r.query, r.position::INTEGER AS position, r.product_id, m.name, c.category, r.score
FROM ranked r JOIN moderated m ON m.product_id = r.product_id
JOIN (SELECT product_id, arg_max_null(category, (updated_at, source_file)) AS category FROM catalog GROUP BY product_id) c
  ON c.product_id = r.product_id
WHERE r.position <= 10
