"""Shared building blocks of the reference SQL that states query results.

Each query module keeps, beside its Spark code, a SQL constant that computes
the same result in plain SQL over views named like the tables (``reviews``,
``requests`` ...).  The tests run these in DuckDB and compare.  They follow
the definitions literally (a self-join per co-rating group, window ranks),
which is fine at test sizes and is exactly what the Spark plans avoid.
"""

# Valid reviews, each review_id once; per-user and per-business means; the
# rating matrix (latest log_offset wins, a tie keeps the larger stars).
RATINGS_CTES = """
ratings AS (
  SELECT DISTINCT review_id, user_id, business_id, stars, log_offset
  FROM reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars IS NOT NULL AND NOT isnan(stars)
),
umeans AS (
  SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_stars
  FROM ratings GROUP BY user_id
),
imeans AS (
  SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_stars
  FROM ratings GROUP BY business_id
),
cells AS (
  SELECT user_id, business_id,
         max({'o': log_offset, 's': stars}).s AS stars,
         count(*) AS n_ratings
  FROM ratings GROUP BY user_id, business_id
)"""


def similarity_ctes(entity: str, via: str, prefix: str) -> str:
    """Pearson similarity ``<prefix>_sims(a, b, n_corated, weight)``."""
    return f"""
{prefix}_sums AS (
  SELECT x.{entity} AS a, y.{entity} AS b, count(*) AS n,
         sum(x.stars) AS sx, sum(y.stars) AS sy, sum(x.stars * y.stars) AS sxy,
         sum(x.stars * x.stars) AS sxx, sum(y.stars * y.stars) AS syy
  FROM cells x JOIN cells y ON x.{via} = y.{via} AND x.{entity} < y.{entity}
  GROUP BY 1, 2
),
{prefix}_terms AS (
  SELECT a, b, n, n * sxy - sx * sy AS c, n * sxx - sx * sx AS vx,
         n * syy - sy * sy AS vy
  FROM {prefix}_sums
),
{prefix}_sims AS (
  SELECT a, b, n AS n_corated,
         greatest(-1.0, least(1.0, sign(c) * sqrt(c * c / (vx * vy)))) AS weight
  FROM {prefix}_terms WHERE c <> 0 AND vx > 0 AND vy > 0
)"""


def topk_ctes(prefix: str, direction: str, k: int = 5) -> str:
    """Top-k edges ``<prefix>_topk(id, neighbor_id, weight, rk)``."""
    edges = f"SELECT a AS id, b AS neighbor_id, weight FROM {prefix}_sims"
    if direction == "symmetric":
        edges += f"\n  UNION ALL SELECT b, a, weight FROM {prefix}_sims"
    return f"""
{prefix}_edges AS (
  {edges}
),
{prefix}_topk AS (
  SELECT * FROM (
    SELECT id, neighbor_id, weight,
           row_number() OVER (PARTITION BY id ORDER BY weight DESC, neighbor_id) AS rk
    FROM {prefix}_edges
  ) WHERE rk <= {k}
)"""


def adjustment_cte(prefix: str, axis: str) -> str:
    """Neighbor adjustment ``<prefix>_adj(user_id, business_id, n_used, adjustment)``."""
    if axis == "user":
        join = f"""FROM reqpairs p
  JOIN {prefix}_topk t ON t.id = p.user_id
  JOIN cells c ON c.user_id = t.neighbor_id AND c.business_id = p.business_id
  JOIN umeans m ON m.user_id = t.neighbor_id"""
    else:
        join = f"""FROM reqpairs p
  JOIN {prefix}_topk t ON t.id = p.business_id
  JOIN cells c ON c.business_id = t.neighbor_id AND c.user_id = p.user_id
  JOIN imeans m ON m.business_id = t.neighbor_id"""
    return f"""
{prefix}_adj AS (
  SELECT p.user_id, p.business_id, CAST(count(*) AS INTEGER) AS n_used,
         sum(t.weight * (c.stars - m.mean_stars)) / sum(abs(t.weight)) AS adjustment
  {join}
  GROUP BY p.user_id, p.business_id
)"""


# Distinct requested pairs with both ids present, and the request rows with
# seen flags and means.
REQUEST_CTES = """
reqpairs AS (
  SELECT DISTINCT user_id, business_id FROM requests
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
req AS (
  SELECT r.user_id, r.business_id, r.stars,
         um.mean_stars AS user_mean, im.mean_stars AS item_mean,
         um.user_id IS NOT NULL AS user_seen, im.business_id IS NOT NULL AS business_seen
  FROM requests r
  LEFT JOIN umeans um ON um.user_id = r.user_id
  LEFT JOIN imeans im ON im.business_id = r.business_id
)"""


def prediction_expr(axis: str, adj: str) -> str:
    """SQL CASE for a neighborhood prediction over ``req`` joined to ``adj``."""
    own = "user_mean" if axis == "user" else "item_mean"
    return f"""CASE
    WHEN user_seen AND business_seen THEN {own} + coalesce({adj}.adjustment, 0.0)
    WHEN business_seen THEN item_mean
    WHEN user_seen THEN user_mean
    ELSE CAST(2.75 AS DOUBLE) END"""


def neighbor_prediction_ctes(axis: str, direction: str, name: str) -> str:
    """CTEs ending in ``<name>(user_id, business_id, stars, cls, prediction)``."""
    entity, via = ("user_id", "business_id") if axis == "user" else ("business_id", "user_id")
    prefix = f"{name}_g"
    return f"""{similarity_ctes(entity, via, prefix)},{topk_ctes(prefix, direction)},{adjustment_cte(prefix, axis)},
{name} AS (
  SELECT req.user_id, req.business_id, req.stars,
         CASE WHEN user_seen AND business_seen THEN 'both_seen'
              WHEN business_seen THEN 'user_unseen'
              WHEN user_seen THEN 'business_unseen'
              ELSE 'both_unseen' END AS cls,
         {prediction_expr(axis, prefix + '_adj')} AS prediction,
         {prefix}_adj.n_used IS NOT NULL AND user_seen AND business_seen AS used_neighbors
  FROM req LEFT JOIN {prefix}_adj
    ON {prefix}_adj.user_id = req.user_id AND {prefix}_adj.business_id = req.business_id
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)
