"""Tick ingestion: publishing, decoding, archiving and cleaning."""
