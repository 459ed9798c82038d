"""Sources and sinks: tables, stop-word files, the landed archive, the post
feed, result stores and JDBC."""
