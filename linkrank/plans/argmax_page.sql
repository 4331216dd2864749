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
r0 AS (SELECT page, out_degree, 1e0 AS pagerank FROM v),
r1 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r0 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r2 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r1 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r3 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r2 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r4 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r3 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r5 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r4 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r6 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r5 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r7 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r6 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r8 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r7 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r9 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r8 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r10 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM v v LEFT JOIN (
    SELECT e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM links e JOIN r9 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page)
SELECT page, pagerank FROM r10 ORDER BY round(pagerank, 6) DESC, page LIMIT 1
