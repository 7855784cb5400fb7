"""Data quality checks, reconciliations and audits that determine whether a build is published."""
