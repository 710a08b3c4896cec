SELECT * FROM listen_counts WHERE date_type = 'D' AND startdate > DATE '{as_of}' - 40
