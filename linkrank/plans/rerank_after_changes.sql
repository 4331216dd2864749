WITH links AS (
  SELECT line_id, dump_file,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 1) AS source,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 2) AS predicate,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 3) AS target
  FROM link_lines
  WHERE regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.')
),
events AS (
  SELECT DISTINCT change_id, lower(trim(op)) AS op, source, target, changed_at
  FROM link_changes
  WHERE lower(trim(op)) IN ('add', 'remove') AND source IS NOT NULL AND target IS NOT NULL
),
latest AS (
  SELECT source, target, op, change_id, changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY source, target ORDER BY changed_at DESC, change_id DESC) AS rn FROM events)
  WHERE rn = 1
),
base AS (SELECT source, target, count(*) AS copies FROM links GROUP BY source, target),
cur AS (
  SELECT coalesce(b.source, l.source) AS source, coalesce(b.target, l.target) AS target,
         CASE WHEN l.op = 'remove' THEN NULL WHEN l.op = 'add' THEN greatest(coalesce(b.copies, 0), 1) ELSE b.copies END AS copies
  FROM base b FULL OUTER JOIN latest l ON b.source = l.source AND b.target = l.target
),
current_links AS (SELECT source, target, CAST(copies AS BIGINT) AS copies FROM cur WHERE copies IS NOT NULL),
cv AS MATERIALIZED (
  SELECT page, CAST(sum(o) AS BIGINT) AS out_degree
  FROM (SELECT source AS page, copies AS o FROM current_links UNION ALL SELECT target, 0 FROM current_links)
  GROUP BY page
),
r0 AS (SELECT page, out_degree, 1e0 AS pagerank FROM cv),
r1 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r0 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r2 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r1 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r3 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r2 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r4 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r3 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r5 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r4 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r6 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r5 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r7 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r6 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r8 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r7 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r9 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r8 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page),
r10 AS MATERIALIZED (
  SELECT v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM cv v LEFT JOIN (
    SELECT e.target AS page, sum(e.copies * r.pagerank / r.out_degree) AS inflow
    FROM current_links e JOIN r9 r ON e.source = r.page
    GROUP BY e.target) u ON v.page = u.page)
SELECT page, out_degree, pagerank FROM r10
