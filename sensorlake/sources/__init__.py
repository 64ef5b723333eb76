"""Sources: stored tables, the telemetry topic (as a stream) and JDBC scans."""
