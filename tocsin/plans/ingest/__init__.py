"""Jobs that ingest raw Reddit, Bluesky and RSS items and publish them to topics as posts."""
