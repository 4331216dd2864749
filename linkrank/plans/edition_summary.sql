WITH links AS (
  SELECT line_id, dump_file,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 1) AS source,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 2) AS predicate,
         regexp_extract(line, '^<([^<> ]+)> <([^<> ]+)> <([^<> ]+)> \.$', 3) AS target
  FROM link_lines
  WHERE regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.')
),
per_line AS (
  SELECT regexp_extract(dump_file, 'links_([^/]*)', 1) AS edition, count(*) AS lines,
         count(*) FILTER (WHERE regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.')) AS links
  FROM link_lines GROUP BY 1
),
per_link AS (
  SELECT regexp_extract(dump_file, 'links_([^/]*)', 1) AS edition, count(DISTINCT (source, target)) AS distinct_links, count(DISTINCT source) AS sources
  FROM links GROUP BY 1
),
per_page AS (
  SELECT edition, count(DISTINCT page) AS pages FROM (
    SELECT regexp_extract(dump_file, 'links_([^/]*)', 1) AS edition, source AS page FROM links
    UNION ALL SELECT regexp_extract(dump_file, 'links_([^/]*)', 1), target FROM links) GROUP BY edition
)
SELECT l.edition, l.lines, l.links, coalesce(k.distinct_links, 0) AS distinct_links,
       coalesce(p.pages, 0) AS pages, coalesce(k.sources, 0) AS sources
FROM per_line l LEFT JOIN per_link k USING (edition) LEFT JOIN per_page p USING (edition)
