"""Generic DataFrame -> DataFrame operators: rules, quarantine, deduplication, lookups, measures."""
