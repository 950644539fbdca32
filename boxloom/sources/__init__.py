"""Sources and sinks: archive members, image bytes, CSV tables and packaged files."""
