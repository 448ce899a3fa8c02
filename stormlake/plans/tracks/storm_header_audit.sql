SELECT h.filename, h.line_no, h.fields[1] AS storm_code, h.declared,
    count(*) FILTER (l.is_observation) AS found, count(*) FILTER (l.is_clean) AS clean,
    coalesce(h.declared = count(*) FILTER (l.is_observation), false) AS complete
FROM current_lines h
JOIN current_lines l ON l.filename = h.filename AND l.header.line_no = h.line_no
GROUP BY h.filename, h.line_no, h.fields[1], h.declared
