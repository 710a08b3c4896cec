SELECT * FROM listen_counts WHERE NOT (date_type = 'D' AND startdate <= DATE '{as_of}' - 40)
