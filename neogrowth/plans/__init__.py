"""Stage plans: normalise (documents to tables), validate, annotate (weekly bands and flags) and reports."""
