"""Reports that track customers across contacts."""
