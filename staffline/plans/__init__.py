"""Jobs composed from the operators: incremental ingestion, uploads and bulk loads."""
