"""Job orchestration: the full medallion pipeline and incremental refreshes."""
