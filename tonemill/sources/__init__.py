"""Review sources and result sinks: tables, files, topics, stores and exports."""
