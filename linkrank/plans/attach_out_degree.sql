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
joined AS (SELECT e.source, e.target, v.out_degree, 1e0 AS pagerank FROM links e JOIN v ON e.source = v.page),
contrib AS (SELECT source, target, pagerank / out_degree AS contribution FROM joined),
inflow AS (SELECT target AS page, sum(contribution) AS inflow FROM contrib GROUP BY target),
filled AS (SELECT v.page, v.out_degree, coalesce(i.inflow, 0e0) AS inflow FROM v LEFT JOIN inflow i ON v.page = i.page)
SELECT page, out_degree, (1 - 0.85e0) + 0.85e0 * inflow AS pagerank FROM filled
