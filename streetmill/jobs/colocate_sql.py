"""DuckDB SQL for the bucketed table jobs. Bucketing does not affect results, so the unbucketed queries are reused."""

from streetmill.plans import integrity_sql, report_sql

REPORT_BUCKETED_TABLES = report_sql.REPORT_STORED_TABLES

CHECK_BUCKETED_KEYS = integrity_sql.CHECK_FOREIGN_KEYS
