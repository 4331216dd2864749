WITH links AS (
  SELECT line_id, dump_file,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 1) AS source,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 2) AS predicate,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 3) AS target
  FROM link_lines
  WHERE regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.')
),
v AS MATERIALIZED (
  SELECT page, CAST(sum(o) AS BIGINT) AS out_degree
  FROM (SELECT source AS page, 1 AS o FROM links UNION ALL SELECT target, 0 FROM links)
  GROUP BY page
),
a0 AS (SELECT page, out_degree, 1e0 AS pagerank FROM v),
a1 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN a0 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b0 AS (SELECT page, out_degree, 1e0 AS pagerank FROM v),
b1 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b0 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b2 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b1 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b3 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b2 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b4 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b3 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b5 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b4 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b6 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b5 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b7 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b6 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b8 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b7 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b9 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b8 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
b10 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN b9 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c0 AS (SELECT page, out_degree, 1e0 AS pagerank FROM v),
c1 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c0 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c2 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c1 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c3 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c2 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c4 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c3 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c5 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c4 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c6 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c5 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c7 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c6 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c8 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c7 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c9 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c8 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
c10 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 1e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN c9 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page)
SELECT * FROM (SELECT 'one_pass' AS variant, page, pagerank FROM a1 ORDER BY round(pagerank, 6) DESC, page LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'ten_passes', page, pagerank FROM b10 ORDER BY round(pagerank, 6) DESC, page LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'unit_inflow', page, pagerank FROM c10 ORDER BY round(pagerank, 6) DESC, page LIMIT 1)
