"""Writers: keyed tables with upserts, JDBC merges, topic folders and the console."""
