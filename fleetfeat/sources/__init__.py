"""Table, file, corpus and message sources and sinks."""
