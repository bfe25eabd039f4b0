"""Sources and sinks: landed tables, CSV files, versioned run storage, folder listings."""
