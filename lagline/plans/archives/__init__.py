"""Jobs that process the downloaded zip archives."""
