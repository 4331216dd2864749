SELECT line_id, string_split(line, ' ')[1] AS source, string_split(line, ' ')[2] AS predicate, string_split(line, ' ')[3] AS target FROM link_lines
