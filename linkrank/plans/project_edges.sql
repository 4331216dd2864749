SELECT CASE WHEN f[1] IS NULL THEN NULL WHEN length(f[1]) <= 2 THEN '' ELSE substring(f[1], 2, length(f[1]) - 2) END AS source, CASE WHEN f[3] IS NULL THEN NULL WHEN length(f[3]) <= 2 THEN '' ELSE substring(f[3], 2, length(f[3]) - 2) END AS target
FROM (SELECT string_split(line, ' ') AS f FROM link_lines) WHERE len(f) >= 3
