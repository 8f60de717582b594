"""Sources and sinks: raw trip files, lookups, the bronze table and gold tables."""
