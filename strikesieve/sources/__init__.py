"""Sources and sinks: input tables, CSV files, stored tables, databases and the market-data provider."""
