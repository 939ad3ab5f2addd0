"""DataFrame-to-DataFrame operators: rules, enrichment, deduplication and audits."""
