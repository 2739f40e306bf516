"""Jobs: each reads tables under a base path, chains operators and owns its writes."""
