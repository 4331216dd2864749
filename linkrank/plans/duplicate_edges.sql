WITH links AS (
  SELECT line_id, dump_file,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 1) AS source,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 2) AS predicate,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 3) AS target
  FROM link_lines
  WHERE regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.')
)
SELECT source, target, count(*) AS copies FROM links GROUP BY source, target HAVING count(*) > 1
