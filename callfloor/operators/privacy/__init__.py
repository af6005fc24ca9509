"""PII detection and anonymization that preserves referential integrity."""
