-- Every unit interval with the registration in force.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{market/registered_output}}
FROM registered_output
