"""Jobs that ingest report files into tables and keep those tables up to date."""
