"""Raw input readers, table storage and exports."""
