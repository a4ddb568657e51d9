"""Table operators: mark cuts, repost folds, keyed inserts and upserts, seed picks, coverage and sinks."""
