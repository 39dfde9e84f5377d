"""Readers and writers: stored tables, CSV corpus, feed transport, broker and relational sinks."""
