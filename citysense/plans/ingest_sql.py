"""DuckDB SQL for ingesting raw export lines and for the quarantined lines."""

from __future__ import annotations

from citysense.plans.typed_sql import number_sql, timestamp_sql

_QUOTED = '"(?:[^"]|"")*"'
_UNQUOTED = '[^,"][^,]*'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})?"

PARSED_LINES_CTE = f"""
body AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS clean
  FROM reading_lines WHERE line_no <> 1
),
parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(clean, '{_FIELD}(?:,{_FIELD})*')
              THEN regexp_extract_all(',' || clean, ',({_QUOTED}|{_UNQUOTED}|)', 1) END AS fields
  FROM body WHERE clean <> ''
),
valued AS (
  SELECT file_name, line_no,
         list_transform(fields, lambda f: nullif(CASE WHEN starts_with(f, '"')
                                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS v
  FROM parsed WHERE len(fields) = 7
)"""

INGEST_READING_FILES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, {timestamp_sql('v[1]')} AS timestamp, v[2] AS node_id, v[3] AS subsystem,
       v[4] AS sensor, v[5] AS parameter, {number_sql('v[6]')} AS value_raw, {number_sql('v[7]')} AS value_hrf
FROM valued"""

QUARANTINE_MALFORMED_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, line, CAST(len(fields) AS INTEGER) AS field_count
FROM parsed WHERE fields IS NULL OR len(fields) <> 7"""
