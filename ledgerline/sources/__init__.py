"""Sources: the bank's tables, dated text files, workbooks and incremental extracts."""
