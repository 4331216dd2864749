WITH parsed AS (
  SELECT report_id, variant, cluster,
         regexp_replace(string_split(report, chr(10))[1], chr(13) || '$', '') AS l1,
         regexp_replace(string_split(report, chr(10))[2], chr(13) || '$', '') AS l2
  FROM run_reports
),
fields AS (
  SELECT report_id, variant, cluster,
         CASE WHEN regexp_full_match(l1, '(?s)Temps d''exécution : (.*) secondes') THEN TRY_CAST(regexp_extract(l1, '(?s)^Temps d''exécution : (.*) secondes$', 1) AS DOUBLE) END AS elapsed_seconds,
         CASE WHEN regexp_full_match(l2, '(?s)Link with the highest PageRank: (.*), PageRank: (.*)') THEN regexp_extract(l2, '(?s)^Link with the highest PageRank: (.*), PageRank: (.*)$', 1) END AS raw_page,
         CASE WHEN regexp_full_match(l2, '(?s)Link with the highest PageRank: (.*), PageRank: (.*)') THEN TRY_CAST(regexp_extract(l2, '(?s)^Link with the highest PageRank: (.*), PageRank: (.*)$', 2) AS DOUBLE) END AS rank
  FROM parsed
),
reports AS (
  SELECT report_id, variant, cluster, elapsed_seconds,
         CASE WHEN starts_with(raw_page, '<') AND ends_with(raw_page, '>') AND length(raw_page) >= 2
              THEN substring(raw_page, 2, length(raw_page) - 2) ELSE raw_page END AS page,
         rank
  FROM fields
)
SELECT variant, count(*) AS runs, count(DISTINCT page) AS top_pages, min(rank) AS min_rank, max(rank) AS max_rank,
       (max(rank) - min(rank)) / max(rank) AS relative_spread
FROM reports WHERE rank IS NOT NULL AND page IS NOT NULL GROUP BY variant
