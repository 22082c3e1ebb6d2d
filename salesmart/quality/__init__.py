"""The data quality gate that runs before publishing, and audits for diagnosing its failures."""
