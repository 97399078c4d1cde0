"""Where data comes from and goes to: topics, partitioned files and literal rows."""
