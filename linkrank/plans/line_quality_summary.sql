SELECT edition, reason, count(*) AS lines FROM (
  SELECT regexp_extract(dump_file, 'links_([^/]*)', 1) AS edition, coalesce(CASE
    WHEN regexp_full_match(line, '<[^<> ]+> <[^<> ]+> <[^<> ]+> \.') THEN NULL
    WHEN line = '' THEN 'empty'
    WHEN starts_with(line, '#') THEN 'comment'
    WHEN contains(line, chr(9)) THEN 'tab'
    WHEN ends_with(line, chr(13)) THEN 'carriage_return'
    WHEN ends_with(line, ' ') THEN 'trailing_space'
    WHEN contains(line, '  ') THEN 'double_space'
    WHEN starts_with(line, '_:') THEN 'blank_node'
    WHEN len(string_split(line, ' ')) < 3 THEN 'too_few_terms'
    WHEN starts_with(string_split(line, ' ')[3], '"') THEN 'literal'
    WHEN len(string_split(line, ' ')) = 3 THEN 'no_final_dot'
    ELSE 'other' END, 'ok') AS reason FROM link_lines) GROUP BY edition, reason
