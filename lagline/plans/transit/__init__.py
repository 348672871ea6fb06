"""Load, export and reporting jobs for the decoded feed and the staging tables."""
