-- The buyers report after all line changes.
-- uses: merge_line_changes AS reported_lines, report_of_lines
SELECT * FROM report_of_lines
