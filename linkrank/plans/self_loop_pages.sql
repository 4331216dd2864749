WITH links AS (
  SELECT line_id, dump_file,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 1) AS source,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 2) AS predicate,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 3) AS target
  FROM link_lines
  WHERE regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.')
)
SELECT source AS page, count(*) AS self_links FROM links WHERE source = target GROUP BY source
