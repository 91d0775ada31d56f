"""Reading and writing: tables, raw log lines, saved report files and the keyed results store."""
