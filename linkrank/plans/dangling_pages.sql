WITH links AS (
  SELECT line_id, dump_file,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 1) AS source,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 2) AS predicate,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 3) AS target
  FROM link_lines
  WHERE regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.')
),
pages AS (
  SELECT page, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree
  FROM (SELECT source AS page, 1 AS o, 0 AS i FROM links UNION ALL SELECT target, 0, 1 FROM links)
  GROUP BY page
)
SELECT page, in_degree FROM pages WHERE out_degree = 0
