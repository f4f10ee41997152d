"""Jobs that ingest a database table into the lake and keep it in sync, in steps or end to end."""
