WITH links AS (
  SELECT line_id, dump_file,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 1) AS source,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 2) AS predicate,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 3) AS target
  FROM link_lines
  WHERE regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.')
),
elinks AS (SELECT regexp_extract(dump_file, 'links_([^/]*)', 1) AS edition, source, target FROM links),
ev AS MATERIALIZED (
  SELECT edition, page, CAST(sum(o) AS BIGINT) AS out_degree
  FROM (SELECT edition, source AS page, 1 AS o FROM elinks UNION ALL SELECT edition, target, 0 FROM elinks)
  GROUP BY edition, page
),
r0 AS (SELECT edition, page, out_degree, 1e0 AS pagerank FROM ev),
r1 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r0 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page),
r2 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r1 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page),
r3 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r2 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page),
r4 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r3 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page),
r5 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r4 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page),
r6 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r5 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page),
r7 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r6 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page),
r8 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r7 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page),
r9 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r8 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page),
r10 AS MATERIALIZED (
  SELECT v.edition, v.page, v.out_degree, (1 - 0.85e0) + 0.85e0 * coalesce(u.inflow, 0e0) AS pagerank
  FROM ev v LEFT JOIN (
    SELECT e.edition, e.target AS page, sum(1 * r.pagerank / r.out_degree) AS inflow
    FROM elinks e JOIN r9 r ON e.edition = r.edition AND e.source = r.page
    GROUP BY e.edition, e.target) u ON v.edition = u.edition AND v.page = u.page)
SELECT edition, page, out_degree, pagerank FROM r10
