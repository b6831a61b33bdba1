"""Training-data preparation: token files, quality rules, search, joins, packing and redaction."""
