"""Writers: catalog tables and file exports."""
