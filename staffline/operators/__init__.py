"""Reports, key audits, deduplication, upserts and ordering over the hiring tables."""
