"""Sources and sinks: invoice lines, uploaded CSV files, stored tables, report files."""
