WITH links AS (
  SELECT line_id, dump_file,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 1) AS source,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 2) AS predicate,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 3) AS target
  FROM link_lines
  WHERE regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.')
)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, page) AS INTEGER) AS position, page, in_degree
FROM (SELECT target AS page, count(*) AS in_degree FROM links GROUP BY target)
ORDER BY in_degree DESC, page
LIMIT 10
