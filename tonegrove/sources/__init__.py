"""Sources and sinks for data directories, audio files, CSV and JSON files, and message topics."""
