"""Multi-step jobs: snapshot copies with a resume journal, and change-table provisioning, ingestion and backfills."""
