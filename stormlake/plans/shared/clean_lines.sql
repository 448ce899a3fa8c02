-- The observations of the current track files that cleaning keeps.
SELECT * FROM current_lines WHERE is_clean
