-- The lines of the current track files.
SELECT * FROM all_lines WHERE NOT is_release
