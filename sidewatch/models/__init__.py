"""Statistical models fitted to the reports."""
