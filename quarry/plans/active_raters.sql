WITH clean AS (
  SELECT "user", item, max(ratings) AS rating FROM ratings
  WHERE "user" IS NOT NULL AND item IS NOT NULL AND ratings IS NOT NULL GROUP BY 1, 2),
popular AS (SELECT item, count(*) AS n_raters FROM clean GROUP BY item HAVING count(*) >= 25),
active AS (
  SELECT "user", count(*) AS n_items FROM clean WHERE item IN (SELECT item FROM popular)
  GROUP BY "user" HAVING count(*) >= 10),
pruned AS (
  SELECT "user", item, rating FROM clean
  WHERE item IN (SELECT item FROM popular) AND "user" IN (SELECT "user" FROM active)),
centred AS (
  SELECT "user", item, rating, rating - avg(rating) OVER (PARTITION BY item) AS centered FROM pruned),
normed AS (
  SELECT *, sqrt(sum(centered * centered) OVER (PARTITION BY item)) AS norm FROM centred),
tgt AS (SELECT "user", centered AS ct, norm AS nt FROM normed WHERE item = 'B00HOTA1X9'),
dots AS (SELECT n.item, sum(n.centered * t.ct) AS dot FROM normed n JOIN tgt t USING ("user") GROUP BY n.item),
sims AS (
  SELECT i.item, CASE WHEN coalesce(d.dot, 0) = 0 THEN 0.0 ELSE d.dot / (i.norm * t.nt) END AS similarity
  FROM (SELECT DISTINCT item, norm FROM normed) i LEFT JOIN dots d USING (item)
  CROSS JOIN (SELECT DISTINCT nt FROM tgt) t),
unrated AS (SELECT DISTINCT "user" FROM pruned WHERE "user" NOT IN (SELECT "user" FROM tgt) AND EXISTS (SELECT 1 FROM tgt))
SELECT "user", n_items FROM active
