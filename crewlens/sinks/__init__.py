"""Writers for published tables, upserts, JSON envelopes and the alert outbox."""
