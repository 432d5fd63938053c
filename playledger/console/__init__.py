"""The echo console: transcripts of uploaded files, and reports on typed lines."""
