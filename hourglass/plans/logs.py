"""Job-log jobs: error records and per-file digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.operators import logs as lg
from hourglass.plans.common import table


def log_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete error records, with continuation lines, from the job logs."""
    return lg.error_records(table(spark, tables_dir, "job_log_lines"))


LOG_ERRORS_SQL = """
WITH l AS (
    SELECT *, regexp_matches(line, '^\\[\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\]') AS is_h FROM job_log_lines
), h AS (
    SELECT *, max(CASE WHEN is_h THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hdr FROM l
), e AS (
    SELECT file_name, line_no AS hdr,
           CAST(strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS logged_at
    FROM l WHERE is_h AND contains(substr(line, 22), 'Error:')
), recs AS (
    SELECT e.file_name, e.hdr AS line_no, e.logged_at,
           string_agg(h.line, chr(10) ORDER BY h.line_no) AS message
    FROM e JOIN h ON e.file_name = h.file_name AND e.hdr = h.hdr
    GROUP BY e.file_name, e.hdr, e.logged_at
)
"""

LOG_ERROR_REPORT_SQL = LOG_ERRORS_SQL + "SELECT file_name, line_no, logged_at, message FROM recs"


def error_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, the five most recent distinct error messages, stamps removed."""
    return lg.error_digest(lg.error_records(table(spark, tables_dir, "job_log_lines")))


ERROR_DIGEST_SQL = LOG_ERRORS_SQL + """
, t AS (
    SELECT file_name, line_no,
           regexp_replace(substr(message, 22), '^\\s+|\\s+$', '', 'g') AS text
    FROM recs
), d AS (
    SELECT file_name, text, min(line_no) AS first_line_no, count(*) AS occurrences FROM t GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY first_line_no DESC) AS rk FROM d
)
SELECT file_name, CAST(rk AS INTEGER) AS rank, first_line_no, occurrences, substr(text, 1, 2000) AS message
FROM r WHERE rk <= 5
"""
