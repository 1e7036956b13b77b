"""Publishing and consuming change messages with Structured Streaming."""
