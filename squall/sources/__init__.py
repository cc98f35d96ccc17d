"""Sources and sinks: tables, the landing area, snapshots and the serving table."""
