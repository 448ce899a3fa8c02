-- The lines of the next release.
SELECT * FROM all_lines WHERE is_release
