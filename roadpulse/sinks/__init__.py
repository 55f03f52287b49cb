"""Output sinks for current state, history, the archive and message topics."""
