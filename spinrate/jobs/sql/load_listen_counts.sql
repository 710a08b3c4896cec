SELECT * FROM listen_counts
